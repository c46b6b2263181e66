"""Raw input to typed rows: JSON request bodies, task forms and uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasklane.functions.bodies import check_bodies
from tasklane.schemas import BODY_KEYS, CATEGORIES, INTEGER_BODY_KEYS, MAX_BODY_BYTES, MAX_LEN

# ------------------------------------------------------------ JSON bodies


def body_schema(endpoint: str) -> T.StructType:
    """Typed columns of an endpoint's body."""
    return T.StructType([
        T.StructField(k, T.LongType() if k in INTEGER_BODY_KEYS else T.StringType())
        for k in BODY_KEYS[endpoint]])


def check_api_bodies(bodies: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when accepted), ``accepted`` and ``fields`` (canonical JSON).

    Size and blank checks run in the JVM; only bodies that pass them are
    parsed, in Arrow batches.
    """
    too_large = F.octet_length("body") > F.lit(MAX_BODY_BYTES)
    blank = F.col("body").rlike(r"^[ \t\n\r]*$")
    early = F.when(too_large, F.lit("too_large")).when(blank, F.lit("empty"))
    staged = bodies.withColumn("_early", early)
    parsed = staged.withColumn("_check", check_bodies(
        F.col("endpoint"), F.when(F.col("_early").isNull(), F.col("body"))))
    return (parsed.withColumn("reason", F.coalesce(F.col("_early"), F.col("_check.reason")))
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("fields", F.col("_check.fields"))
            .drop("_early", "_check"))


def endpoint_bodies(checked: DataFrame, endpoint: str) -> DataFrame:
    """Every body of one endpoint, with ``accepted``, ``reason`` and its typed values.

    Values are NULL for rejected bodies and for missing or NULL keys.
    """
    rows = checked.where(F.col("endpoint") == endpoint)
    values = F.from_json(F.col("fields"), body_schema(endpoint))
    return rows.withColumn("_v", values).select(
        *[c for c in checked.columns if c not in ("fields", "body")],
        *[F.col(f"_v.{k}").alias(k) for k in BODY_KEYS[endpoint]])


def typed_bodies(checked: DataFrame, endpoint: str) -> DataFrame:
    """Accepted bodies of one endpoint with their values as typed columns."""
    return endpoint_bodies(checked, endpoint).where(F.col("accepted")).drop("accepted", "reason")


def write_ingested(checked: DataFrame, target_root: str) -> None:
    """Write accepted bodies as one typed table per endpoint, and the rest to quarantine."""
    for endpoint in BODY_KEYS:
        typed_bodies(checked, endpoint).write.mode("overwrite").parquet(f"{target_root}/{endpoint}")
    quarantine(checked).write.mode("overwrite").parquet(f"{target_root}/quarantine")


def quarantine(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted")).select("body_id", "ts", "endpoint", "reason", "body")


# ------------------------------------------------------------- task forms

FORM_FIELDS = ["title", "description", "category", "price", "status", "expiry"]
_DIGITS = r"^[+-]?[0-9]+\z"
_WHEN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def form_value(fields: Column, name: str) -> Column:
    """Value of the first pair named exactly ``name``; ``''`` when absent."""
    first = F.try_element_at(F.filter(fields, lambda f: f["name"] == F.lit(name)), F.lit(1))
    return F.coalesce(first["value"], F.lit(""))


def parse_price(text: Column) -> Column:
    """'' gives 0; a sign and ASCII digits within 64 bits give the number; else NULL."""
    number = F.when(text.rlike(_DIGITS), text.try_cast("bigint"))
    return F.when(text == "", F.lit(0).cast("bigint")).otherwise(number)


def parse_expiry(text: Column) -> Column:
    """'YYYY-MM-DD' with an optional 'THH:MM:SS' or ' HH:MM:SS', without zone; else NULL."""
    return F.when(text.rlike(_WHEN), text.try_cast("timestamp_ntz"))


def parse_task_forms(forms: DataFrame) -> DataFrame:
    """Typed task fields of each form and the sorted list of fields that break the rules."""
    values = {name: form_value(F.col("fields"), name) for name in FORM_FIELDS}
    typed = forms.select(
        "form_id", "ts", "actor_id",
        values["title"].alias("title"), values["description"].alias("description"),
        values["category"].alias("category"), parse_price(values["price"]).alias("price"),
        values["status"].alias("status"), parse_expiry(values["expiry"]).alias("expiry"))

    def over(col: str, table: str = "tasks") -> Column:
        return F.char_length(col) > F.lit(MAX_LEN[(table, col)])

    checks = F.array(
        F.when((F.col("title") == "") | over("title"), F.lit("title")),
        F.when((F.col("category") == "") | over("category") | ~F.col("category").isin(CATEGORIES),
               F.lit("category")),
        F.when((F.col("status") == "") | over("status"), F.lit("status")),
        F.when(F.col("price").isNull() | (F.col("price") == 0), F.lit("price")),
        F.when(F.col("expiry").isNull(), F.lit("expiry")),
    )
    errors = F.array_sort(F.filter(checks, lambda e: e.isNotNull()))
    return typed.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


# ---------------------------------------------------------------- uploads

EXTENSION = r"(\.[^./]*)$"


def form_posters(forms: DataFrame, users: DataFrame) -> DataFrame:
    """(form_id, user_id, college_id) of the forms whose actor is a known user."""
    return forms.select("form_id", F.col("actor_id").alias("user_id")).join(
        users.select(F.col("id").alias("user_id"), "college_id"), "user_id", "inner")


def attachment_paths(uploads: DataFrame, posters: DataFrame) -> DataFrame:
    """Stored path of every upload to a form with a poster (see ``form_posters``).

    The name is ``/public/{key}/{user}_{college}_{h}{ext}`` with ``h`` eight
    hex digits fixed by (form_id, key, pos), so a rerun names files alike.
    Identical repeated upload rows count once.
    """
    tag = F.substr(F.sha2(F.concat_ws("/", F.col("form_id").cast("string"), F.col("key"),
                                       F.col("pos").cast("string")), 256), F.lit(1), F.lit(8))
    ext = F.regexp_extract(F.col("filename"), EXTENSION, 1)
    path = F.format_string("/public/%s/%d_%d_%s%s", F.col("key"), F.col("user_id"),
                           F.col("college_id"), tag, ext)
    return uploads.dropDuplicates().join(posters, "form_id", "inner").withColumn("path", path)


def attachment_manifest(uploads: DataFrame, posters: DataFrame) -> DataFrame:
    """Per (form_id, key), the stored paths in upload order (ties by file name)."""
    item = F.struct("pos", "filename", "path")
    lists = attachment_paths(uploads, posters).groupBy("form_id", "key").agg(
        F.sort_array(F.collect_list(item)).alias("_items"))
    return lists.select("form_id", "key", F.transform("_items", lambda i: i["path"]).alias("paths")) \
        .withColumn("n_files", F.size("paths"))
