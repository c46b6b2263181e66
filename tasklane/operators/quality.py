"""Data-quality checks and the cascade rules of the entity tables.

Plain Parquet enforces none of the database's rules, so each rule is a job:
field validation, uniqueness, references, and the cascading deletes that
keep references whole.  All checks run on any loaded snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklane.functions.text import is_blank_or_null, is_email, known_category
from tasklane.schemas import MAX_LEN
from tasklane.session import cut_lineage
from tasklane.sources.snapshot import Tables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------- validation

def _too_long(table: str, field: str) -> Column:
    return F.char_length(F.col(field)) > F.lit(MAX_LEN[(table, field)])


def _field_rules(table: str) -> dict[str, Column]:
    """Per field, the first failing message (NULL when the field passes)."""
    def required(field: str, *more: tuple[Column, str]) -> Column:
        rule = F.when(is_blank_or_null(F.col(field)), F.lit("is required"))
        for cond, msg in more:
            rule = rule.when(cond, F.lit(msg))
        return rule

    def email(field: str) -> tuple[Column, str]:
        return ~is_email(F.col(field)), "must be a type of email"

    def length(field: str) -> tuple[Column, str]:
        return _too_long(table, field), "is too long"

    if table == "colleges":
        return {
            "name": required("name", length("name")),
            "domain": required("domain", email("domain"), length("domain")),
        }
    if table == "users":
        return {
            "name": required("name", length("name")),
            "email": required("email", email("email"), length("email")),
            "dept": required("dept", length("dept")),
            "avatar": F.when(_too_long("users", "avatar"), F.lit("is too long")),
            "mobile": F.when(_too_long("users", "mobile"), F.lit("is too long")),
        }
    if table == "tasks":
        return {
            "title": required("title", length("title")),
            "category": required("category", length("category"),
                                 (~known_category(F.col("category")), "is not a known category")),
            "status": required("status", length("status")),
            "price": F.when(F.col("price").isNull() | (F.col("price") == 0), F.lit("is required")),
            "expiry": F.when(F.col("expiry").isNull(), F.lit("is required")),
        }
    raise ValueError(f"no validation rules for {table}")


# The validated fields, in the order the checks report them.
VALIDATED_FIELDS = [
    ("colleges", "name"), ("colleges", "domain"),
    ("users", "name"), ("users", "email"), ("users", "dept"), ("users", "avatar"), ("users", "mobile"),
    ("tasks", "title"), ("tasks", "category"), ("tasks", "status"), ("tasks", "price"),
    ("tasks", "expiry"),
]


def failing_fields(df: DataFrame, table: str) -> DataFrame:
    """One row per (id, field) of ``df`` that breaks a rule, with its message."""
    checks = F.array(*[F.struct(F.lit(f).alias("field"), rule.alias("message"))
                       for f, rule in _field_rules(table).items()])
    failed = F.filter(checks, lambda c: c["message"].isNotNull())
    return (df.select("id", F.explode(failed).alias("f"))
            .select(F.lit(table).alias("table_name"), "id", "f.field", "f.message"))


def validate_rows(t: Tables) -> DataFrame:
    """Every stored college, user and task field that breaks a validation rule."""
    return _union_all([failing_fields(t.colleges, "colleges"), failing_fields(t.users, "users"),
                       failing_fields(t.tasks, "tasks")])


# ------------------------------------------------------------- uniqueness

#: So many values at most reach one task, but for rows that share a value.
VALUES_PER_TASK = 500_000


def unique_rules(t: Tables) -> list[tuple[str, DataFrame, Column]]:
    """Each uniqueness rule as (name, table, value as text); NULL values never clash."""
    rules = [(f"{name}.id", df, F.col("id").cast("string")) for name, df in t.items()]
    pair = F.when(F.col("task_id").isNotNull() & F.col("task_worker_id").isNotNull(),
                  F.concat_ws(",", F.col("task_id").cast("string"), F.col("task_worker_id").cast("string")))
    rules += [
        ("colleges.name", t.colleges, F.col("name")),
        ("colleges.domain", t.colleges, F.col("domain")),
        ("users.email", t.users, F.col("email")),
        ("users.mobile", t.users, F.col("mobile")),
        ("task_requests.task_id,task_worker_id", t.task_requests, pair),
        ("payment_details.task_request_id", t.payment_details, F.col("task_request_id").cast("string")),
    ]
    return rules


def rule_values(t: Tables) -> DataFrame:
    """(rule, value, id) for every rule, one scan per table."""
    parts = []
    for name, df in t.items():
        mine = [(rule, value) for rule, table, value in unique_rules(t) if table is df]
        items = F.array(*[F.struct(F.lit(rule).alias("rule"), value.alias("value")) for rule, value in mine])
        parts.append(df.select("id", F.explode(items).alias("r"))
                     .select("r.rule", "r.value", "id").where(F.col("value").isNotNull()))
    return _union_all(parts)


def dealt_by_value(values: DataFrame) -> DataFrame:
    """The rows of ``rule_values`` with equal values together, in as many partitions as keep each one small.

    Nearly all values are distinct, so a task that counts them holds about all it reads.
    """
    return values.repartition(values.count() // VALUES_PER_TASK + 1, "rule", "value")


def repeated_values(values: DataFrame) -> DataFrame:
    """(rule, value, n_rows) of the values that more than one row holds."""
    return dealt_by_value(values).groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def unique_violations(t: Tables) -> DataFrame:
    """Values held by more than one row, per rule, with the sorted ids holding them.

    All rules are checked in one pass: values are dealt out once, and only
    rows holding a repeated value are gathered into id lists.
    """
    same = Window.partitionBy("rule", "value")
    held = dealt_by_value(rule_values(t)).withColumn("n_rows", F.count(F.lit(1)).over(same)).where("n_rows > 1")
    return held.groupBy("rule", "value").agg(F.first("n_rows").alias("n_rows"), F.sort_array(F.collect_list("id")).alias("ids"))


# ------------------------------------------------------------- references

def references(t: Tables) -> list[tuple[str, DataFrame, str, DataFrame]]:
    """The nine references as (name, child table, child column, parent table)."""
    return [
        ("users.college_id", t.users, "college_id", t.colleges),
        ("tasks.user_id", t.tasks, "user_id", t.users),
        ("tasks.college_id", t.tasks, "college_id", t.colleges),
        ("task_requests.task_id", t.task_requests, "task_id", t.tasks),
        ("task_requests.task_worker_id", t.task_requests, "task_worker_id", t.users),
        ("payment_details.task_request_id", t.payment_details, "task_request_id", t.task_requests),
        ("payment_details.task_owner_id", t.payment_details, "task_owner_id", t.users),
        ("tasks.payment_id", t.tasks, "payment_id", t.payment_details),
        ("fcm_tokens.user_id", t.fcm_tokens, "user_id", t.users),
    ]


def dangling(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` names no ``parent.id``."""
    keys = parent.select(F.col("id").alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_rows(t: Tables) -> DataFrame:
    """Every child row and reference whose parent is missing (direct misses only)."""
    return _union_all([
        dangling(child, column, parent).select(
            F.lit(ref).alias("ref"), F.col("id").alias("child_id"), F.col(column).alias("missing"))
        for ref, child, column, parent in references(t)
    ])


# ------------------------------------------------------------------ audit

def integrity_audit(t: Tables) -> DataFrame:
    """Failure counts of every validation, uniqueness and reference check."""
    spark = t.colleges.sparkSession
    names = ([f"valid:{tbl}.{fld}" for tbl, fld in VALIDATED_FIELDS]
             + [f"unique:{rule}" for rule, _, _ in unique_rules(t)]
             + [f"ref:{ref}" for ref, *_ in references(t)])
    checks = spark.createDataFrame([(n,) for n in names], "check string")
    valid = validate_rows(t).groupBy(
        F.concat(F.lit("valid:"), F.col("table_name"), F.lit("."), F.col("field")).alias("check")
    ).agg(F.count(F.lit(1)).alias("failures"))
    unique = repeated_values(rule_values(t)).groupBy(F.concat(F.lit("unique:"), F.col("rule")).alias("check")) \
        .agg(F.sum("n_rows").alias("failures"))
    refs = orphan_rows(t).groupBy(F.concat(F.lit("ref:"), F.col("ref")).alias("check")) \
        .agg(F.count(F.lit(1)).alias("failures"))
    counts = _union_all([valid, unique, refs])
    return checks.join(counts, "check", "left").select(
        "check", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


# ---------------------------------------------------------------- cascade

def _keep_with_parents(child: DataFrame, links: list[tuple[str, DataFrame]]) -> DataFrame:
    """``child`` rows whose every non-NULL link column names a row of its parent.

    Parent ids are made distinct first; that aggregation already partitions
    them by id, so the join that follows needs no further shuffle of them.
    """
    columns = child.columns
    for column, parent in links:
        keys = parent.select(F.col("id").alias(column)).distinct().withColumn("_hit", F.lit(True))
        child = (child.join(keys, column, "left")
                 .where(F.col(column).isNull() | F.col("_hit")).select(*columns))
    return child


def cascade(t: Tables) -> tuple[Tables, DataFrame]:
    """Remove every row that references a missing parent, following the cascades.

    The order colleges, users, tasks, requests, payments, tokens visits each
    parent before its children, so one pass reaches the fixed point; the one
    cycle (tasks.payment_id) only sets NULL, which happens last.  Task
    ``worker_id`` is not a reference and stays.

    Returns the new tables and the kept tasks whose ``payment_id`` was set
    to NULL.  The ids kept in each table are stored, so that its children do not
    derive it again.
    """
    kept_ids = lambda df: cut_lineage(df.select("id"))
    users = _keep_with_parents(t.users, [("college_id", t.colleges)])
    user_ids = kept_ids(users)
    kept_tasks = _keep_with_parents(t.tasks, [("user_id", user_ids), ("college_id", t.colleges)])
    requests = _keep_with_parents(t.task_requests,
                                  [("task_id", kept_ids(kept_tasks)), ("task_worker_id", user_ids)])
    payments = _keep_with_parents(t.payment_details,
                                  [("task_request_id", kept_ids(requests)), ("task_owner_id", user_ids)])
    tokens = _keep_with_parents(t.fcm_tokens, [("user_id", user_ids)])
    payment_ids = kept_ids(payments)
    nulled = dangling(kept_tasks, "payment_id", payment_ids)
    tasks = null_missing_payments(kept_tasks, payment_ids)
    return Tables(t.colleges, users, tasks, requests, payments, tokens), nulled


def null_missing_payments(tasks: DataFrame, payments: DataFrame) -> DataFrame:
    """Set ``tasks.payment_id`` to NULL where that payment no longer exists."""
    present = payments.select(F.col("id").alias("payment_id")).distinct() \
        .withColumn("_paid", F.lit(True))
    return tasks.join(present, "payment_id", "left").select(*[
        F.when(F.col("_paid"), F.col("payment_id")).alias("payment_id") if c == "payment_id"
        else F.col(c) for c in tasks.columns])


def repair_report(before: Tables, after: Tables, nulled: DataFrame) -> DataFrame:
    """Rows before, removed and after per table, and payment ids set to NULL."""
    parts = []
    spark = before.colleges.sparkSession
    for (name, old), (_, new) in zip(before.items(), after.items()):
        n_old = old.agg(F.count(F.lit(1))).scalar()
        n_new = new.agg(F.count(F.lit(1))).scalar()
        n_null = nulled.agg(F.count(F.lit(1))).scalar() if name == "tasks" else F.lit(0).cast("long")
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"), n_old.alias("rows_before"),
            (n_old - n_new).alias("rows_removed"), n_new.alias("rows_after"),
            n_null.alias("nulled")))
    return _union_all(parts)


# ------------------------------------------------------------ assignments

def assignment_consistency(t: Tables) -> DataFrame:
    """Tasks whose status, worker and approved requests disagree with approval."""
    tasks = t.tasks.select("id", "status", "worker_id")
    approved = t.task_requests.where(F.col("status") == "approved").select(
        F.col("task_id").alias("id"), "task_worker_id")
    per_task = approved.join(tasks.select("id", "worker_id"), "id", "inner").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_approved"),
        F.max((F.col("task_worker_id") == F.col("worker_id")).cast("int")).alias("worker_ok"),
        F.max(F.when(F.col("worker_id").isNull(), 1)
              .otherwise((F.col("task_worker_id") != F.col("worker_id")).cast("int"))).alias("stray"),
    )
    joined = tasks.join(per_task, "id", "left")
    status, worker = F.col("status"), F.col("worker_id")
    problems = F.array(
        F.when(F.col("n_approved") > 1, F.lit("many_approved")),
        F.when(status.isin("assigned", "completed") & worker.isNull(), F.lit("no_worker")),
        F.when((status == "open") & worker.isNotNull(), F.lit("open_with_worker")),
        F.when(worker.isNotNull() & (F.coalesce(F.col("worker_ok"), F.lit(0)) == 0),
               F.lit("worker_not_approved")),
        F.when(F.col("stray") == 1, F.lit("approved_not_worker")),
    )
    return joined.select("id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
