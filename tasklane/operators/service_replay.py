"""Every write that the service received, in time order, each seeing what all earlier ones changed.

The inputs are numbered in one timeline.  What happens to colleges and users
depends on each other only: who exists, in which college, and who holds which
name, domain, email or mobile.  So these writes are settled first.  All are
judged at once under an assumption of which ones apply, then again with what
came out, until nothing changes; as each looks only at earlier ones, this ends
with what doing them one by one would give.

From then on it is known when each user and college exists.  Tasks, requests and
payments then depend on their task alone and are replayed by task, and device tokens
on their user and token.  Nothing names a new user, college or task, since new ids are
ones that no input mentions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklane.operators import ingest
from tasklane.operators.action_log import LAST, replay_commands
from tasklane.operators.commands import WriteResult, conform, with_defaults
from tasklane.operators.entities import USER_PATCH_FIELDS, college_fields_bad, user_fields_bad
from tasklane.operators.numbering import free_ids, number_rows
from tasklane.operators.unique_values import ALWAYS, NEVER, clashing, digest
from tasklane.schemas import ACTIONS, BODY_KEYS
from tasklane.session import carry_over, cut_lineage
from tasklane.sources.snapshot import Tables

COLLEGE_FIELDS = ["name", "domain"]
LOGGED = [a for a in ACTIONS if a != "checkout"]


def union(*parts: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def timeline(bodies: DataFrame, forms: DataFrame, log: DataFrame) -> DataFrame:
    """(source, input_id, ts, seq) of every write in the order of its time; bodies go before forms, forms before commands."""
    parts = [bodies.where(F.col("endpoint") != "login").select("ts", F.lit(0).alias("place"), F.col("body_id").alias("input_id")),
             forms.select("ts", F.lit(1).alias("place"), F.col("form_id").alias("input_id")),
             log.where(F.col("action").isin(LOGGED)).select("ts", F.lit(2).alias("place"), F.col("seq").alias("input_id"))]
    names = F.array(*map(F.lit, ("api_bodies", "task_forms", "action_log")))
    numbered = number_rows(union(*parts), "seq", F.col("ts"), F.col("place"), F.col("input_id"))
    return cut_lineage(numbered.select(names[F.col("place")].alias("source"), "input_id", "ts", "seq"))


def histories(rows: DataFrame, edits: DataFrame, applied: DataFrame, fields: list[str]) -> DataFrame:
    """Rows and their edits by time: what each edit found (``_old_``), would leave (``_new_``), and ``until`` when.

    ``applied`` has the seq of the edits assumed to apply.  Stored rows are there
    from ALWAYS on, with kind ``stored``.
    """
    stored = rows.select("id", "version", *fields, F.lit(ALWAYS).alias("seq"), F.lit("stored").alias("kind"), F.lit(True).alias("_in"))
    both = union(stored, edits.join(applied.withColumn("_in", F.lit(True)).hint("merge"), "seq", "left"))
    both = both.withColumn("_in", F.coalesce("_in", F.lit(False)))
    by_time = Window.partitionBy("id").orderBy("seq")
    before, after = by_time.rowsBetween(Window.unboundedPreceding, -1), by_time.rowsBetween(1, Window.unboundedFollowing)
    old = {f"_old_{f}": F.last(F.when(F.col("_in"), F.col(f)), ignorenulls=True).over(before) for f in fields}
    old["_old_version"] = (F.first("version", ignorenulls=True).over(before)
                           + F.count_if(F.col("_in") & (F.col("kind") != "stored")).over(before)).cast("int")
    old["until"] = F.coalesce(F.min(F.when(F.col("_in"), F.col("seq"))).over(after), F.lit(NEVER))
    found = both.withColumns(old)
    return found.withColumns({f"_new_{f}": F.coalesce(f, f"_old_{f}") for f in fields})


@dataclass(frozen=True)
class Settled:
    """Colleges and users through time: their histories, when they disappear (id, by), and each write's outcome."""

    colleges: DataFrame
    users: DataFrame
    colleges_gone: DataFrame
    users_gone: DataFrame
    outcomes: DataFrame


def settle_people(t: Tables, user_edits: DataFrame, college_edits: DataFrame, deletions: DataFrame) -> Settled:
    """Settle registrations, profile and college edits, and deletions of users and colleges.

    Edits have seq, kind (the endpoint), the row's ``id``, actor_id, accepted,
    expected_version and fields; deletions have seq, action, actor_id and college_id.
    """
    user_edits, college_edits, deletions = map(cut_lineage, (user_edits, college_edits, deletions))
    actors = union(*(df.select(F.col("actor_id").alias("id")) for df in (user_edits, college_edits, deletions))).distinct()
    people = t.users.join(actors, "id", "left_semi")
    for key in ("email", "mobile"):  # and whoever holds what an edit asks for
        people = people.unionByName(t.users.join(user_edits.select(key).distinct(), key, "left_semi").select(*t.users.columns))
    people = cut_lineage(people.dropDuplicates(["id"]))
    applied, before = user_edits.select("seq").limit(0), None
    while True:
        gone_colleges = (deletions.where(F.col("action") == "delete_college").join(applied.hint("merge"), "seq")
                         .groupBy(F.col("college_id").alias("id")).agg(F.min("seq").alias("by")))
        users = cut_lineage(histories(people, user_edits, applied, USER_PATCH_FIELDS))
        colleges = cut_lineage(histories(t.colleges, college_edits, applied, COLLEGE_FIELDS))
        # A user goes on their own wish or with the college they are in at that time.
        homes = users.where("_in").join(gone_colleges.select(F.col("id").alias("_new_college_id"), "by"), "_new_college_id")
        gone_users = union(homes.where((F.col("seq") < F.col("by")) & (F.col("by") <= F.col("until"))).select("id", "by"),
                           deletions.where(F.col("action") == "delete_user").join(applied.hint("merge"), "seq")
                           .select(F.col("actor_id").alias("id"), F.col("seq").alias("by")))
        gone_users = cut_lineage(gone_users.groupBy("id").agg(F.min("by").alias("by")))

        def lasting(rows: DataFrame, gone: DataFrame, column: str, name: str) -> DataFrame:
            """(column, name): until when each row exists."""
            return rows.select("id").distinct().join(gone, "id", "left").select(
                F.col("id").alias(column), F.coalesce("by", F.lit(NEVER)).alias(name))

        def exists(name: str) -> Column:
            return F.coalesce(F.col(name) >= F.col("seq"), F.lit(False))

        def flag_taken(rows: DataFrame, gone: DataFrame, keys: list[str]) -> DataFrame:
            """The edits among ``rows`` with ``_dup``: another row holds one of their values at that time."""
            edits = rows.where(F.col("kind") != "stored")
            held = rows.where("_in").join(gone, "id", "left").withColumn("until", F.least("until", "by"))
            taken = union(*(clashing(edits.select("seq", "id", F.col(f"_new_{k}").alias("value")),
                                     held.select(F.col("id").alias("holder"), F.col(f"_new_{k}").alias("value"),
                                                 F.col("seq").alias("since"), "until"), "seq") for k in keys)).distinct()
            return edits.join(taken.withColumn("_dup", F.lit(True)), "seq", "left")

        acting = lasting(people, gone_users, "actor_id", "_actor_until")
        colleges_last = lasting(t.colleges, gone_colleges, "college_id", "_college_until")
        stale = F.col("expected_version") != F.col("_old_version")
        new = {f: F.col(f"_new_{f}") for f in [*USER_PATCH_FIELDS, *COLLEGE_FIELDS]}
        patch = F.col("kind") == "user_patch"
        of_users = (flag_taken(users, gone_users, ["email", "mobile"]).join(acting, "actor_id", "left").drop("college_id")
                    .join(colleges_last.withColumnRenamed("college_id", "_new_college_id"), "_new_college_id", "left")
                    .select("seq", F.when(~F.col("accepted"), "invalid").when(patch & ~exists("_actor_until"), "unauthorized")
                            .when(user_fields_bad(new["name"], new["email"], new["dept"], new["mobile"], new["avatar"]), "invalid")
                            .when(patch & stale, "edit_conflict").when(F.col("_dup"), "duplicate")
                            .when(~exists("_college_until"), "missing_parent").otherwise("applied").alias("outcome")))
        patch = F.col("kind") == "college_patch"
        of_colleges = (flag_taken(colleges, gone_colleges, COLLEGE_FIELDS).join(acting, "actor_id", "left")
                       .join(colleges_last.withColumnRenamed("college_id", "id"), "id", "left")
                       .select("seq", F.when(~exists("_actor_until"), "unauthorized").when(~F.col("accepted"), "invalid")
                               .when(patch & ~exists("_college_until"), "not_found")
                               .when(college_fields_bad(new["name"], new["domain"]), "invalid")
                               .when(patch & stale, "edit_conflict").when(F.col("_dup"), "duplicate")
                               .otherwise("applied").alias("outcome")))
        of_deletions = (deletions.join(acting, "actor_id", "left").join(colleges_last, "college_id", "left")
                        .select("seq", F.when(~exists("_actor_until"), "unauthorized")
                                .when((F.col("action") == "delete_college") & ~exists("_college_until"), "not_found")
                                .otherwise("applied").alias("outcome")))
        outcomes = cut_lineage(union(of_users, of_colleges, of_deletions))
        applied = carry_over(outcomes.where(F.col("outcome") == "applied").select("seq"))
        now = digest(applied)
        if now == before:
            others = (t.users.join(people.select("id"), "id", "left_anti").select("id", "college_id")
                      .join(gone_colleges.withColumnRenamed("id", "college_id"), "college_id").select("id", "by"))
            return Settled(colleges, users, cut_lineage(gone_colleges), cut_lineage(gone_users.unionByName(others)), outcomes)
        before = now


def with_edits(rows: DataFrame, table: str, history: DataFrame, fields: list[str], patch: str, seq: int) -> DataFrame:
    """A table with the last values that applied edits up to ``seq`` left, and the rows they added."""
    history = history.where(F.col("_in") & (F.col("seq") <= seq))
    last = history.where((F.col("until") > seq) & (F.col("kind") == patch)).select(
        "id", F.lit(True).alias("_hit"), (F.col("_old_version") + 1).alias("_new_version"), *[f"_new_{f}" for f in fields])
    edited = rows.join(last, "id", "left").select(*[
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in (*fields, "version") else F.col(c)
        for c in rows.columns])
    added = history.where(~F.col("kind").isin(patch, "stored")).select("id", "ts", *fields)
    return conform(edited, rows).unionByName(with_defaults(added, table, now=F.col("ts")))


def replay_tokens(t: Tables, added: DataFrame, removed: DataFrame, lasting: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All device tokens, stored and ``added`` (seq, new_id, ts, user_id, token), and outcomes of removals.

    Each token is there from ``seq`` on, and until one of the ``removed`` takes it ``until`` when that is not NULL.
    ``lasting`` (user_id, _user_until) tells how long deleted users exist.
    """
    copies = union(t.fcm_tokens.withColumn("seq", F.lit(ALWAYS)),
                   added.select(F.col("new_id").alias("id"), "user_id", "token", F.col("ts").alias("created_at"), "seq"))
    asked = removed.select("user_id", "token").distinct().withColumn("_asked", F.lit(True))
    copies = copies.join(asked, ["user_id", "token"], "left")
    both = union(copies.where("_asked").withColumn("_copy", F.lit(True)),
                 removed.select("seq", "user_id", "token").withColumn("_copy", F.lit(False)))
    by_time = Window.partitionBy("user_id", "token").orderBy("seq")
    last = lambda copy: F.max(F.when(F.col("_copy") == copy, F.col("seq"))).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(~F.col("_copy"), F.col("seq"))).over(by_time.rowsBetween(1, Window.unboundedFollowing))
    both = cut_lineage(both.withColumns({"_last_copy": last(True), "_last_removal": last(False), "until": later}))
    stays = F.col("_last_copy").isNotNull() & F.coalesce(F.col("_last_copy") > F.col("_last_removal"), F.lit(True))
    outcomes = both.where("not _copy").join(lasting, "user_id", "left").select("seq", F.when(
        stays & (F.coalesce("_user_until", F.lit(NEVER)) >= F.col("seq")), "applied").otherwise("noop").alias("outcome"))
    return union(copies.where("_asked is null"), both.where("_copy")), outcomes


def number_inputs(t: Tables, bodies: DataFrame, forms: DataFrame, log: DataFrame) -> tuple[DataFrame, int]:
    """The timeline, and a number that makes new ids when added to a ``seq``: no table has them and no input names them."""
    order = timeline(bodies, forms, log)
    ids = lambda df: [df.select(F.col(c).cast("long").alias("id")) for c in df.columns if c.endswith("_id") and c not in (
        "body_id", "gateway_order_id", "input_id", "form_id")]
    by_endpoint = [ingest.endpoint_bodies(bodies, e) for e in BODY_KEYS if e != "login"]
    named = union(*(part for df in (*by_endpoint, log.where(F.col("action").isin(LOGGED)), forms) for part in ids(df)))
    return order, free_ids(union(*(df.select("id") for _, df in t.items())), named, order.count())


@dataclass(frozen=True)
class ServiceHistory:
    """The tables at any time, by the ``order`` (source, input_id, ts, seq) of the inputs, and an outcome per input."""

    tables_at: Callable[[int], Tables]
    order: DataFrame
    outcomes: DataFrame


def replay_service_writes(t: Tables, bodies: DataFrame, forms: DataFrame, uploads: DataFrame, log: DataFrame) -> WriteResult:
    """The tables after all inputs, and an outcome per input (source, input_id); see ``service_history``."""
    history = service_history(t, bodies, forms, uploads, log)
    return WriteResult(history.tables_at(LAST), history.outcomes)


def service_history(t: Tables, bodies: DataFrame, forms: DataFrame, uploads: DataFrame, log: DataFrame) -> ServiceHistory:
    """Replay all inputs once, keeping when each change came and went.

    ``bodies`` are checked (see ``ingest.check_api_bodies``).  Each input counts as
    the write job of its kind treats it on the tables that all earlier inputs left.
    """
    bodies = cut_lineage(bodies.where(F.col("endpoint") != "login"))
    order, first = number_inputs(t, bodies, forms, log)
    numbered = lambda df, source, key: df.join(
        order.where(F.col("source") == source).select(F.col("input_id").alias(key), "seq"), key)
    by_endpoint = {e: numbered(ingest.endpoint_bodies(bodies, e), "api_bodies", "body_id").withColumn("kind", F.lit(e))
                   for e in BODY_KEYS if e != "login"}
    log = numbered(log.where(F.col("action").isin(LOGGED)).withColumnRenamed("seq", "input_id"), "action_log", "input_id")
    log = cut_lineage(log.drop("input_id"))
    new_id = F.col("seq") + first

    registered = by_endpoint["register"].withColumns(
        {"id": new_id, "mobile": F.coalesce("mobile", F.lit("")), "avatar": F.lit("default")})
    # An edit without a known row has a number of its own.
    own = lambda column: F.coalesce(column, -F.col("seq")).alias("id")
    user_edits = union(registered, by_endpoint["user_patch"].withColumn("id", own("actor_id")))
    college_edits = union(by_endpoint["college_create"].withColumn("id", new_id),
                          by_endpoint["college_patch"].withColumn("id", own("target_id")))
    base = ["seq", "kind", "id", "ts", "actor_id", "accepted", "expected_version"]
    settled = settle_people(t, user_edits.select(*base, *USER_PATCH_FIELDS), college_edits.select(*base, *COLLEGE_FIELDS),
                            log.where(F.col("action").isin("delete_user", "delete_college")))

    # Where every user is at any time, until they go.
    moved = settled.users.where("_in").select("id", F.col("seq").alias("since"), "until", F.col("_new_college_id").alias("college_id"))
    still = t.users.join(moved.select("id"), "id", "left_anti").select(
        "id", F.lit(ALWAYS).alias("since"), F.lit(NEVER).alias("until"), "college_id")
    places = cut_lineage(moved.unionByName(still).join(settled.users_gone, "id", "left").withColumn("until", F.least("until", "by")))

    posters = numbered(forms, "task_forms", "form_id").select("form_id", "seq", F.col("actor_id").alias("user_id")).join(
        places.withColumnRenamed("id", "user_id"), "user_id").where("since < seq and seq <= until").select("form_id", "user_id", "college_id")
    posters = cut_lineage(posters)
    manifest = cut_lineage(ingest.attachment_manifest(uploads, posters))
    posted = numbered(ingest.parse_task_forms(forms), "task_forms", "form_id").join(posters, "form_id", "left")
    posted = posted.withColumn("outcome", F.when(F.col("user_id").isNull(), "unauthorized").when(~F.col("valid"), "invalid")
                               .otherwise("applied"))
    for key in ("images", "files"):
        paths = manifest.where(F.col("key") == key).select("form_id", F.col("paths").alias(key))
        posted = posted.join(paths, "form_id", "left").withColumn(key, F.coalesce(key, F.array().cast("array<string>")))
    posted = cut_lineage(posted)
    new_tasks = posted.where(F.col("outcome") == "applied").withColumn("id", new_id).drop("actor_id", "form_id", "valid", "errors")

    lasting = places.groupBy(F.col("id").alias("user_id")).agg(F.max("until").alias("_user_until"))
    tokens = by_endpoint["device_token"].join(lasting, "user_id", "left")
    unfit = ~F.col("accepted") | F.coalesce(F.col("token") == "", F.lit(True)) | (F.char_length("token") > 512)
    tokens = cut_lineage(tokens.withColumn("new_id", new_id).withColumn("outcome", F.when(unfit, "invalid").when(
        F.coalesce(F.col("_user_until") < F.col("seq"), F.lit(True)), "missing_parent").otherwise("applied")))
    removals = by_endpoint["device_token_delete"]
    all_tokens, removed = replay_tokens(t, tokens.where(F.col("outcome") == "applied"), removals.where("accepted"), lasting)

    asked = by_endpoint["order"].withColumnRenamed("task_request_id", "request_id").withColumn("new_id", new_id)
    complete = F.col("accepted")
    for column in ("amount", "task_id", "request_id"):
        complete = complete & F.coalesce(F.col(column) != 0, F.lit(False))

    def edited(seq: int, device_tokens: DataFrame) -> Tables:
        """The tables after the input ``seq`` without what commands, orders and deletions did."""
        posted_by_then = with_defaults(new_tasks.where(F.col("seq") <= seq), "tasks", now=F.col("ts"))
        return t.replace(colleges=with_edits(t.colleges, "colleges", settled.colleges, COLLEGE_FIELDS, "college_patch", seq),
                         users=with_edits(t.users, "users", settled.users, USER_PATCH_FIELDS, "user_patch", seq),
                         tasks=t.tasks.unionByName(posted_by_then), fcm_tokens=conform(device_tokens, t.fcm_tokens))

    # Tokens count here even if they were removed later, as their users may have gone before that.
    result = replay_commands(edited(LAST, all_tokens), log, settled.colleges_gone, settled.users_gone, new_id, asked.where(complete))

    def tables_at(seq: int) -> Tables:
        there = (F.col("seq") <= seq) & (F.coalesce("until", F.lit(NEVER)) > seq)
        return result.tables_at(edited(seq, all_tokens.where(there)), seq)

    on_tasks = result.outcomes.where(~F.col("action").isin("delete_user", "delete_college")).select("seq", "outcome")
    invalid = lambda df: df.select("seq", F.lit("invalid").alias("outcome"))
    outcomes = union(settled.outcomes, on_tasks, posted.select("seq", "outcome"), tokens.select("seq", "outcome"), removed,
                     invalid(removals.where("not accepted")), invalid(asked.where(~complete)))
    return ServiceHistory(tables_at, order, order.join(outcomes, "seq").select("source", "input_id", "outcome"))
