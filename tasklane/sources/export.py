"""The service's JSON envelopes, built with Spark's JSON writer.

Documents are ``{"metadata": .., "data": [..]}`` for feeds and
``{"data": {..}}`` for task details.  NULL values are written as JSON null,
times as RFC 3339 in UTC, and ``images`` and ``files`` only when non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.functions.time import rfc3339_utc

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_text(value: Column) -> Column:
    return F.to_json(value, _JSON_OPTIONS)


def ntz_rfc3339(ts: Column) -> Column:
    """A TIMESTAMP_NTZ value, taken as UTC, in RFC 3339."""
    text = F.regexp_replace(ts.cast("string"), " ", "T")
    return F.when(ts.isNull(), F.lit(None)).otherwise(F.concat(text, F.lit("Z")))


def with_optional_arrays(obj_json: Column, arrays: dict[str, Column]) -> Column:
    """Append ``"name": [..]`` to a JSON object text for each non-empty array."""
    out = obj_json
    for name, arr in arrays.items():
        extra = F.concat(F.lit(f',"{name}":'), json_text(arr))
        tail = F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, extra).otherwise(F.lit(""))
        out = F.concat(out.substr(F.lit(1), F.length(out) - 1), tail, F.lit("}"))
    return out


def card_json(prefix_fields: list[Column], suffix_fields: list[Column], arrays: dict[str, Column]) -> Column:
    obj = json_text(F.struct(*prefix_fields, *suffix_fields))
    return with_optional_arrays(obj, arrays)


def feed_documents(pages: DataFrame) -> DataFrame:
    """One feed envelope per college from a grouped first page.

    ``pages`` has the card columns, ``college_id``, ``position``,
    ``total_records`` and ``last_page``.
    """
    card = card_json([
        F.col("id"), F.col("user_id"), F.col("college_id"), F.col("title"), F.col("description"),
        F.col("category"), F.col("price"), F.col("status"), rfc3339_utc(F.col("created_at")).alias("time"),
        ntz_rfc3339(F.col("expiry")).alias("expiry"), F.col("user_name"), F.col("user_avatar"),
        F.col("user_rating")], [], {"images": F.col("images")})
    per_college = pages.groupBy("college_id").agg(
        F.sort_array(F.collect_list(F.struct("position", card.alias("card")))).alias("_cards"),
        F.max("total_records").alias("total_records"), F.max("last_page").alias("last_page"))
    meta = json_text(F.struct(F.lit(1).alias("current_page"), F.lit(10).alias("page_size"),
                              F.lit(1).alias("first_page"), F.col("last_page"), F.col("total_records")))
    doc = F.concat(F.lit('{"metadata":'), meta, F.lit(',"data":['),
                   F.array_join(F.transform("_cards", lambda c: c["card"]), ","), F.lit("]}"))
    return per_college.select("college_id", F.size("_cards").alias("n_cards"), "total_records",
                              doc.alias("doc"))


def task_documents(details: DataFrame) -> DataFrame:
    """One ``{"data": ..}`` envelope per task detail row."""
    body = card_json([
        F.col("id"), F.col("user_id"), F.col("college_name"), F.col("title"), F.col("description"),
        F.col("category"), F.col("price"), F.col("status"), rfc3339_utc(F.col("created_at")).alias("time"),
        ntz_rfc3339(F.col("expiry")).alias("expiry"), F.col("user_name"), F.col("user_avatar"),
        F.col("user_rating"), F.col("requesters")], [], {"images": F.col("images"), "files": F.col("files")})
    return details.select("id", F.size("requesters").alias("n_requesters"),
                          F.concat(F.lit('{"data":'), body, F.lit("}")).alias("doc"))


def write_documents(docs: DataFrame, folder: str, partition: str | None = None, compression: str = "none") -> None:
    """Write the ``doc`` column as text, one document per line (per partition value)."""
    columns = [partition, "doc"] if partition else ["doc"]
    writer = docs.select(*columns).write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.text(folder, compression=compression)
