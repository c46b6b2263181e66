"""Inserts and patches of colleges, users, device tokens, orders and tasks.

Inputs are checked request bodies (see :mod:`tasklane.operators.ingest`)
with their typed values, or parsed task forms.  Each function returns the
new tables and one outcome per input row, in the order column ``body_id``
(``form_id`` for forms).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.text import is_email
from tasklane.operators.commands import (WriteResult, conform, flag_first, flag_known, next_ids,
                                         with_defaults)
from tasklane.operators.unique_values import settle_edits
from tasklane.schemas import MAX_LEN
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _long(c: Column, table: str, field: str) -> Column:
    return F.char_length(c) > F.lit(MAX_LEN[(table, field)])


def flag_stored_clash(df: DataFrame, keys: Sequence[str], stored: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: some key's value equals that of a stored row."""
    any_hit = F.lit(False)
    for key in keys:
        values = stored.select(F.col(key).alias("_value")).distinct().withColumn(f"_hit_{key}", F.lit(True))
        df = df.join(values, df[key] == values["_value"], "left").drop("_value")
        any_hit = any_hit | F.coalesce(F.col(f"_hit_{key}"), F.lit(False))
    return df.withColumn(flag, any_hit).drop(*[f"_hit_{k}" for k in keys])


def settle_in_order(candidates: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The candidates accepted when taken in ``order``, each refused if it shares
    any key value with an earlier accepted one.

    Rounds accept every candidate that comes first on all of its keys among
    those left, then drop those left that share a key with a newly accepted
    one.  The earliest candidate left is always accepted, so the rounds end;
    the remaining set is checkpointed between rounds.  Returns ``order`` of
    the accepted rows.
    """
    left = candidates.select(order, *keys)
    accepted = []
    while True:
        firsts = left
        for key in keys:
            m = left.groupBy(key).agg(F.min(order).alias(f"_min_{key}"))
            firsts = firsts.join(m, key, "inner")
        cond = None
        for key in keys:
            c = F.col(order) == F.col(f"_min_{key}")
            cond = c if cond is None else cond & c
        new = cut_lineage(firsts.where(cond).select(order, *keys))
        if new.isEmpty():
            break
        accepted.append(new.select(order))
        rest = left.join(new.select(order), order, "left_anti")
        for key in keys:
            rest = rest.join(new.select(key).distinct(), key, "left_anti")
        left = cut_lineage(rest)
        if left.isEmpty():
            break
    if not accepted:
        return candidates.sparkSession.createDataFrame([], f"{order} bigint")
    out = accepted[0]
    for part in accepted[1:]:
        out = out.unionByName(part)
    return out


def flag_batch_clash(df: DataFrame, keys: Sequence[str], accepted: DataFrame, order: str,
                     flag: str) -> DataFrame:
    """Add ``flag``: some key's value is held by an accepted row with a lower ``order``."""
    hits = []
    for key in keys:
        lowest = accepted.groupBy(key).agg(F.min(order).alias(f"_first_{key}"))
        df = df.join(lowest, key, "left")
        hits.append(F.coalesce(F.col(f"_first_{key}") < F.col(order), F.lit(False)))
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    return df.withColumn(flag, any_hit).drop(*[f"_first_{k}" for k in keys])


def _address_ok(c: Column) -> Column:
    return F.coalesce(is_email(c), F.lit(False))


# --------------------------------------------------------------- colleges

def college_fields_bad(name: Column, domain: Column) -> Column:
    """Whether a college's fields break the rules for stored colleges."""
    return (_blank(name) | _blank(domain) | _long(name, "colleges", "name") | _long(domain, "colleges", "domain")
            | ~_address_ok(domain))


def insert_colleges(t: Tables, bodies: DataFrame) -> WriteResult:
    """Add colleges from create bodies; names and domains stay unique, in body order."""
    b = flag_known(bodies, "actor_id", t.users, "_actor")
    bad = ~F.col("accepted") | college_fields_bad(F.col("name"), F.col("domain"))
    b = flag_stored_clash(b, ["name", "domain"], t.colleges, "_stored")
    early = (F.when(~F.col("_actor"), F.lit("unauthorized")).when(bad, F.lit("invalid"))
             .when(F.col("_stored"), F.lit("duplicate")))
    b = b.withColumn("_early", early)
    settled = settle_in_order(b.where(F.col("_early").isNull()), ["name", "domain"], "body_id")
    accepted = b.join(settled, "body_id", "left_semi")
    b = flag_batch_clash(b, ["name", "domain"], accepted, "body_id", "_batch")
    outcome = F.coalesce(F.col("_early"), F.when(F.col("_batch"), F.lit("duplicate")).otherwise(F.lit("applied")))
    b = b.withColumn("outcome", outcome)
    b = cut_lineage(b)
    applied = F.col("outcome") == "applied"
    b = b.withColumn("id", F.when(applied, next_ids(t.colleges, F.col("body_id"))))
    added = b.where(applied).select("id", "name", "domain")
    colleges = t.colleges.unionByName(with_defaults(added, "colleges"))
    return WriteResult(t.replace(colleges=colleges), b.select(
        "body_id", "outcome", "id", F.when(applied, F.col("name")).alias("name"),
        F.when(applied, F.col("domain")).alias("domain")))


def patch_colleges(t: Tables, bodies: DataFrame) -> WriteResult:
    """Partial college edits with a version check; absent fields keep their value."""
    stored = t.colleges.select(F.col("id").alias("target_id"), F.col("name").alias("_old_name"),
                               F.col("domain").alias("_old_domain"), F.col("version").alias("_old_version"))
    b = flag_known(bodies, "actor_id", t.users, "_actor").join(stored, "target_id", "left")
    b = (b.withColumn("_new_name", F.coalesce("name", "_old_name"))
          .withColumn("_new_domain", F.coalesce("domain", "_old_domain")))
    bad_merge = college_fields_bad(F.col("_new_name"), F.col("_new_domain"))
    stale = F.col("expected_version").isNotNull() & (F.col("expected_version") != F.col("_old_version"))
    early = (F.when(~F.col("_actor"), F.lit("unauthorized")).when(~F.col("accepted"), F.lit("invalid"))
             .when(F.col("_old_version").isNull(), F.lit("not_found")).when(bad_merge, F.lit("invalid"))
             .when(stale, F.lit("edit_conflict")))
    b = b.withColumn("_early", early)
    edits = b.where(F.col("_early").isNull()).select(
        "body_id", F.col("target_id").alias("id"), F.col("_new_name").alias("name"), F.col("_new_domain").alias("domain"),
        F.lit(True).alias("_ok"))
    b = b.join(settle_edits(edits, t.colleges, ["name", "domain"], "body_id").select("body_id", "_first", "_dup"),
               "body_id", "left")
    b = cut_lineage(b.withColumn("outcome", F.coalesce(
        F.col("_early"),
        F.when(F.col("body_id") > F.col("_first"), F.lit("edit_conflict")),
        F.when(F.col("_dup"), F.lit("duplicate")),
        F.lit("applied"))))
    applied = F.col("outcome") == "applied"
    changes = b.where(applied).select(F.col("target_id").alias("id"), F.col("_new_name").alias("_pn"),
                                      F.col("_new_domain").alias("_pd"))
    c = t.colleges.join(changes, "id", "left")
    hit = F.col("_pn").isNotNull()
    c = (c.withColumn("name", F.when(hit, F.col("_pn")).otherwise(F.col("name")))
          .withColumn("domain", F.when(hit, F.col("_pd")).otherwise(F.col("domain")))
          .withColumn("version", F.when(hit, F.col("version") + 1).otherwise(F.col("version"))))
    return WriteResult(t.replace(colleges=conform(c, t.colleges)), b.select(
        "body_id", "outcome", F.when(applied, F.col("target_id")).alias("id"),
        F.when(applied, F.col("_new_name")).alias("name"), F.when(applied, F.col("_new_domain")).alias("domain"),
        F.when(applied, F.col("_old_version") + 1).cast("int").alias("version")))


def merge_duplicate_colleges(t: Tables) -> WriteResult:
    """Unite colleges whose names differ in case and white space only; the lowest id survives.

    Users and tasks of the others move to it.  One row per college tells where it
    went and how many of them moved.
    """
    name = F.lower(F.regexp_replace(F.regexp_replace("name", r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", " "))
    named = t.colleges.select("id", F.coalesce(name, F.concat(F.lit("\n"), "id")).alias("_name")).distinct()
    survivors = named.groupBy("_name").agg(F.min("id").alias("merged_into"))
    merged = cut_lineage(named.join(survivors, "_name").select("id", "merged_into"))
    moves = merged.where("id != merged_into").select(F.col("id").alias("college_id"), F.col("merged_into").alias("_to"))

    def moved(rows: DataFrame) -> DataFrame:
        return rows.join(moves, "college_id", "left").select(*[
            F.coalesce("_to", c).alias(c) if c == "college_id" else F.col(c) for c in rows.columns])

    outcomes = merged
    for table in ("users", "tasks"):
        counts = getattr(t, table).join(moves, "college_id").groupBy(F.col("college_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
        outcomes = outcomes.join(counts, "id", "left").withColumn(f"moved_{table}", F.coalesce("_n", F.lit(0)).cast("long")).drop("_n")
    colleges = t.colleges.join(moves, F.col("id") == F.col("college_id"), "left_anti")
    return WriteResult(t.replace(colleges=colleges, users=moved(t.users), tasks=moved(t.tasks)), outcomes)


# ------------------------------------------------------------------ users

def user_fields_bad(name: Column, email: Column, dept: Column, mobile: Column, avatar: Column | None = None) -> Column:
    """Whether a user's fields break the rules for stored users."""
    bad = (_blank(name) | _blank(email) | _blank(dept) | ~_address_ok(email)
           | _long(name, "users", "name") | _long(email, "users", "email")
           | _long(dept, "users", "dept") | _long(mobile, "users", "mobile"))
    return bad if avatar is None else bad | _long(avatar, "users", "avatar")


def register_users(t: Tables, bodies: DataFrame) -> WriteResult:
    """Register users; emails and mobiles stay unique, clashes settled in body order."""
    b = bodies.withColumn("mobile", F.coalesce(F.col("mobile"), F.lit("")))
    bad = ~F.col("accepted") | user_fields_bad(F.col("name"), F.col("email"), F.col("dept"), F.col("mobile"))
    b = flag_stored_clash(b, ["email", "mobile"], t.users, "_stored")
    b = flag_known(b, "college_id", t.colleges, "_college")
    b = b.withColumn("_bad", bad)
    blocking = ~F.col("_bad") & ~F.col("_stored") & F.col("_college")
    settled = settle_in_order(b.where(blocking), ["email", "mobile"], "body_id")
    accepted = b.join(settled, "body_id", "left_semi")
    b = flag_batch_clash(b, ["email", "mobile"], accepted, "body_id", "_batch")
    outcome = (F.when(F.col("_bad"), F.lit("invalid"))
               .when(F.col("_stored") | F.col("_batch"), F.lit("duplicate"))
               .when(~F.col("_college"), F.lit("missing_parent")).otherwise(F.lit("applied")))
    b = b.withColumn("outcome", outcome)
    b = cut_lineage(b)
    applied = F.col("outcome") == "applied"
    b = b.withColumn("id", F.when(applied, next_ids(t.users, F.col("body_id"))))
    added = b.where(applied).select("id", "college_id", "name", "email", "mobile", "dept", "ts")
    users = t.users.unionByName(with_defaults(added, "users", now=F.col("ts")))
    return WriteResult(t.replace(users=users), b.select(
        "body_id", "outcome", "id", *[F.when(applied, F.col(c)).alias(c)
                                      for c in ("college_id", "email", "mobile")]))


USER_PATCH_FIELDS = ["college_id", "name", "email", "mobile", "avatar", "dept"]


def patch_users(t: Tables, bodies: DataFrame) -> WriteResult:
    """Users edit their own profile with a version check; emails and mobiles stay unique."""
    stored = t.users.select(F.col("id").alias("actor_id"), F.col("version").alias("_old_version"),
                            *[F.col(c).alias(f"_old_{c}") for c in USER_PATCH_FIELDS])
    b = bodies.join(stored, "actor_id", "left")
    for c in USER_PATCH_FIELDS:
        b = b.withColumn(f"_new_{c}", F.coalesce(F.col(c), F.col(f"_old_{c}")))
    bad_merge = user_fields_bad(F.col("_new_name"), F.col("_new_email"), F.col("_new_dept"), F.col("_new_mobile"),
                                F.col("_new_avatar"))
    stale = F.col("expected_version").isNotNull() & (F.col("expected_version") != F.col("_old_version"))
    early = (F.when(~F.col("accepted"), F.lit("invalid"))
             .when(F.col("_old_version").isNull(), F.lit("unauthorized"))
             .when(bad_merge, F.lit("invalid")).when(stale, F.lit("edit_conflict")))
    b = flag_known(b.withColumn("_early", early), "_new_college_id", t.colleges, "_college")
    edits = b.where(F.col("_early").isNull()).select(
        "body_id", F.col("actor_id").alias("id"), F.col("_new_email").alias("email"), F.col("_new_mobile").alias("mobile"),
        F.col("_college").alias("_ok"))
    b = b.join(settle_edits(edits, t.users, ["email", "mobile"], "body_id").select("body_id", "_first", "_dup"),
               "body_id", "left")
    b = cut_lineage(b.withColumn("outcome", F.coalesce(
        F.col("_early"),
        F.when(F.col("body_id") > F.col("_first"), F.lit("edit_conflict")),
        F.when(F.col("_dup"), F.lit("duplicate")),
        F.when(~F.col("_college"), F.lit("missing_parent")),
        F.lit("applied"))))
    applied = F.col("outcome") == "applied"
    changes = b.where(applied).select(F.col("actor_id").alias("id"), F.lit(True).alias("_hit"),
                                      *[F.col(f"_new_{c}").alias(f"_p_{c}") for c in USER_PATCH_FIELDS])
    u = t.users.join(changes, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    for c in USER_PATCH_FIELDS:
        u = u.withColumn(c, F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)))
    u = u.withColumn("version", F.when(hit, F.col("version") + 1).otherwise(F.col("version")))
    return WriteResult(t.replace(users=conform(u, t.users)), b.select(
        "body_id", "outcome", F.when(applied, F.col("actor_id")).alias("id"),
        *[F.when(applied, F.col(f"_new_{c}")).alias(c)
          for c in ("college_id", "name", "email", "mobile", "dept", "avatar")],
        F.when(applied, F.col("_old_version") + 1).cast("int").alias("version")))


# ----------------------------------------------------------- device tokens

def add_device_tokens(t: Tables, bodies: DataFrame) -> WriteResult:
    """Store tokens exactly as given; repeats add rows."""
    b = flag_known(bodies, "user_id", t.users, "_user")
    bad = ~F.col("accepted") | _blank(F.col("token")) | (F.char_length("token") > 512)
    outcome = (F.when(bad, F.lit("invalid")).when(~F.col("_user"), F.lit("missing_parent"))
               .otherwise(F.lit("applied")))
    b = b.withColumn("outcome", outcome)
    b = cut_lineage(b)
    applied = F.col("outcome") == "applied"
    b = b.withColumn("id", F.when(applied, next_ids(t.fcm_tokens, F.col("body_id"))))
    added = b.where(applied).select("id", "user_id", "token", F.col("ts").alias("created_at"))
    tokens = t.fcm_tokens.unionByName(conform(added, t.fcm_tokens))
    return WriteResult(t.replace(fcm_tokens=tokens), b.select(
        "body_id", "outcome", "id", F.when(applied, F.col("user_id")).alias("user_id"),
        F.when(applied, F.col("token")).alias("token")))


def remove_device_tokens(t: Tables, bodies: DataFrame) -> WriteResult:
    """Remove every stored copy of a (user, token) pair; the first request per pair applies."""
    copies = t.fcm_tokens.groupBy("user_id", "token").agg(F.count(F.lit(1)).alias("_copies"))
    b = bodies.join(copies, ["user_id", "token"], "left")
    early = (F.when(~F.col("accepted"), F.lit("invalid"))
             .when(F.col("_copies").isNull(), F.lit("noop")))
    b = b.withColumn("_early", early)
    b = flag_first(b, F.col("_early").isNull(), ["user_id", "token"], "body_id", "_win")
    b = b.withColumn("outcome", F.coalesce(
        F.col("_early"), F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("noop"))))
    b = cut_lineage(b)
    applied = F.col("outcome") == "applied"
    gone = b.where(applied).select("user_id", "token")
    tokens = t.fcm_tokens.join(gone, ["user_id", "token"], "left_anti")
    return WriteResult(t.replace(fcm_tokens=tokens), b.select(
        "body_id", "outcome",
        F.when(applied, F.col("_copies")).otherwise(F.lit(0)).cast("int").alias("removed")))


# ------------------------------------------------------------------ orders

def record_orders(t: Tables, bodies: DataFrame) -> WriteResult:
    """Record one pending payment per valid order body."""
    payable = (t.task_requests.where(F.col("status") == "pending")
               .join(t.tasks.select(F.col("id").alias("task_id"), F.col("user_id").alias("_owner"), "price"),
                     "task_id", "inner")
               .groupBy(F.col("id").alias("task_request_id"))
               .agg(F.min("task_id").alias("_task"), F.min("_owner").alias("_owner"),
                    F.min("price").alias("_price")))
    b = flag_known(bodies, "actor_id", t.users, "_actor").join(payable, "task_request_id", "left")
    recorded = t.payment_details.select(F.col("task_request_id").alias("id"))
    b = flag_known(b, "task_request_id", recorded, "_recorded")
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == 0)

    bad = ~F.col("accepted") | missing("amount") | missing("task_id") | missing("task_request_id")
    mismatch = ((F.col("_task") != F.col("task_id")) | (F.col("_owner") != F.col("actor_id"))
                | F.col("_price").isNull() | (F.col("_price") != F.col("amount")))
    early = (F.when(bad, F.lit("invalid")).when(~F.col("_actor"), F.lit("unauthorized"))
             .when(F.col("_task").isNull(), F.lit("not_found")).when(mismatch, F.lit("unauthorized"))
             .when(F.col("_recorded"), F.lit("duplicate")))
    b = b.withColumn("_early", early)
    b = flag_first(b, F.col("_early").isNull(), ["task_request_id"], "body_id", "_win")
    b = b.withColumn("outcome", F.coalesce(
        F.col("_early"), F.when(F.col("_win"), F.lit("applied")).otherwise(F.lit("duplicate"))))
    b = cut_lineage(b)
    applied = F.col("outcome") == "applied"
    b = b.withColumn("id", F.when(applied, next_ids(t.payment_details, F.col("body_id"))))
    added = b.where(applied).select(
        "id", "task_request_id", F.col("actor_id").alias("task_owner_id"), "amount",
        F.lit(None).cast("string").alias("razorpay_payment_id"),
        F.col("gateway_order_id").alias("razorpay_order_id"),
        F.lit(None).cast("string").alias("razorpay_signature"), F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), F.lit(1).alias("version"))
    payments = t.payment_details.unionByName(conform(added, t.payment_details))
    return WriteResult(t.replace(payment_details=payments), b.select(
        "body_id", "outcome", "id", *[F.when(applied, F.col(c)).alias(c) for c in ("task_request_id", "amount")],
        F.when(applied, F.col("gateway_order_id")).alias("razorpay_order_id")))


# ------------------------------------------------------------------- tasks

def post_tasks(t: Tables, parsed_forms: DataFrame, manifest: DataFrame) -> WriteResult:
    """Post valid parsed forms as tasks of the poster's college, with attachment paths."""
    actors = t.users.select(F.col("id").alias("actor_id"), F.col("college_id").alias("_college"),
                            F.lit(True).alias("_actor"))
    f = parsed_forms.join(actors, "actor_id", "left")
    for key in ("images", "files"):
        paths = manifest.where(F.col("key") == key).select("form_id", F.col("paths").alias(f"_{key}"))
        f = f.join(paths, "form_id", "left")
    outcome = (F.when(F.col("_actor").isNull(), F.lit("unauthorized"))
               .when(~F.col("valid"), F.lit("invalid")).otherwise(F.lit("applied")))
    f = f.withColumn("outcome", outcome)
    f = cut_lineage(f)
    applied = F.col("outcome") == "applied"
    empty = F.array().cast("array<string>")
    cols = {
        "id": next_ids(t.tasks, F.col("form_id")), "user_id": F.col("actor_id"),
        "college_id": F.col("_college"), "title": F.col("title"), "description": F.col("description"),
        "category": F.col("category"), "price": F.col("price"), "status": F.col("status"),
        "expiry": F.col("expiry"), "images": F.coalesce(F.col("_images"), empty),
        "files": F.coalesce(F.col("_files"), empty), "created_at": F.col("ts"),
    }
    f = f.select("form_id", "outcome", *[F.when(applied, v).alias(k) for k, v in cols.items()])
    added = f.where(applied).select(
        *cols.keys(), F.lit(None).cast("bigint").alias("worker_id"), F.col("created_at").alias("updated_at"),
        F.lit("college").alias("scope"), F.lit(None).cast("bigint").alias("payment_id"),
        F.lit(1).alias("version"))
    tasks = t.tasks.unionByName(conform(added, t.tasks))
    return WriteResult(t.replace(tasks=tasks), f)
