"""Declared schemas of the entity tables and raw inputs, and value domains."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()
STRS = T.ArrayType(S)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


COLLEGES = _schema(("id", L), ("name", S), ("domain", S), ("version", I))

USERS = _schema(
    ("id", L), ("college_id", L), ("name", S), ("email", S), ("mobile", S),
    ("avatar", S), ("dept", S), ("tasks_completed", I), ("earned", L),
    ("rating", D), ("created_at", TS), ("version", I),
)

TASKS = _schema(
    ("id", L), ("user_id", L), ("worker_id", L), ("college_id", L), ("title", S),
    ("description", S), ("category", S), ("price", L), ("status", S),
    ("created_at", TS), ("updated_at", TS), ("expiry", NTZ), ("images", STRS),
    ("files", STRS), ("scope", S), ("payment_id", L), ("version", I),
)

TASK_REQUESTS = _schema(
    ("id", L), ("task_id", L), ("task_worker_id", L), ("status", S),
    ("version", I), ("created_at", TS),
)

PAYMENT_DETAILS = _schema(
    ("id", L), ("task_request_id", L), ("task_owner_id", L), ("amount", L),
    ("razorpay_payment_id", S), ("razorpay_order_id", S),
    ("razorpay_signature", S), ("status", S), ("created_at", TS),
    ("updated_at", TS), ("version", I),
)

FCM_TOKENS = _schema(("id", L), ("user_id", L), ("token", S), ("created_at", TS))

ACCESS_LOG = _schema(
    ("event_id", L), ("client", S), ("user_id", L), ("method", S), ("route", S),
    ("status", I), ("ts", TS), ("received_at", TS),
)

ACTION_LOG = _schema(
    ("seq", L), ("ts", TS), ("actor_id", L), ("action", S), ("task_id", L),
    ("worker_id", L), ("college_id", L), ("expected_version", I),
)

API_BODIES = _schema(
    ("body_id", L), ("ts", TS), ("endpoint", S), ("actor_id", L),
    ("target_id", L), ("expected_version", I), ("gateway_order_id", S),
    ("body", S),
)

FORM_FIELD = T.StructType([T.StructField("name", S), T.StructField("value", S)])
TASK_FORMS = _schema(
    ("form_id", L), ("ts", TS), ("actor_id", L), ("fields", T.ArrayType(FORM_FIELD)),
)

UPLOADS = _schema(
    ("form_id", L), ("key", S), ("pos", I), ("filename", S), ("size_bytes", L),
)

PAYMENT_CALLBACKS = _schema(
    ("callback_id", L), ("event_ts", TS), ("received_at", TS),
    ("razorpay_order_id", S), ("razorpay_payment_id", S), ("razorpay_signature", S),
)

# The six entity tables, in parent-before-child order.
ENTITY_SCHEMAS: dict[str, T.StructType] = {
    "colleges": COLLEGES,
    "users": USERS,
    "tasks": TASKS,
    "task_requests": TASK_REQUESTS,
    "payment_details": PAYMENT_DETAILS,
    "fcm_tokens": FCM_TOKENS,
}

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "access_log": ACCESS_LOG,
    "action_log": ACTION_LOG,
    "api_bodies": API_BODIES,
    "task_forms": TASK_FORMS,
    "uploads": UPLOADS,
    "payment_callbacks": PAYMENT_CALLBACKS,
}

ALL_SCHEMAS = {**ENTITY_SCHEMAS, **INPUT_SCHEMAS}

# The fifteen task categories the service accepts, in its own order.
CATEGORIES = [
    "Academic Assistance", "Tutor Home/Virtual", "Books Rent/Buy", "Vehicle Rent",
    "Document Printing", "Resume Creation", "Job Search Support", "Grocery Shopping",
    "Fashion", "Social Media", "IT Support", "Graphic Design", "Delivery",
    "Ride sharing", "Catering/Cooking",
]

# Workflow commands of the action log.
ACTIONS = [
    "submit", "withdraw", "approve", "reject", "checkout",
    "delete_task", "delete_user", "delete_college",
]

# Length limits of the stored string columns, in characters.
MAX_LEN = {
    ("colleges", "name"): 255, ("colleges", "domain"): 255,
    ("users", "name"): 255, ("users", "email"): 255, ("users", "dept"): 255,
    ("users", "avatar"): 512, ("users", "mobile"): 15,
    ("tasks", "title"): 255, ("tasks", "category"): 255, ("tasks", "status"): 32,
}

# Keys each JSON request body may carry, by endpoint, and which are integers.
BODY_KEYS = {
    "register": ["college_id", "name", "email", "mobile", "dept"],
    "login": ["email"],
    "user_patch": ["college_id", "name", "email", "mobile", "avatar", "dept"],
    "order": ["task_id", "task_request_id", "amount"],
    "device_token": ["user_id", "token"],
    "device_token_delete": ["user_id", "token"],
    "college_create": ["name", "domain"],
    "college_patch": ["name", "domain"],
}
INTEGER_BODY_KEYS = {"college_id", "user_id", "task_id", "task_request_id", "amount"}

# Largest accepted request body, in UTF-8 bytes.
MAX_BODY_BYTES = 1_048_576
