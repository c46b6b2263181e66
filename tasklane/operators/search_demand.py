"""Every search string of the request log answered at once, to see what people look for in vain.

Testing each name for each string would be a cross join.  Instead names are indexed by
their runs of one to three characters, and a search is compared only with the
names that hold the rarest run of its own.  Plain strings of up to three characters
are runs themselves, so their answer is a count in the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklane.session import cut_lineage

RUN = 3


def decoded(text: Column) -> Column:
    """A URL-encoded value as text; NULL with a broken escape or invalid UTF-8."""
    pieces = F.regexp_extract_all(F.translate(text, "+", " "), F.lit(r"%[0-9A-Fa-f]{2}|[^%]+"), F.lit(0))
    as_hex = F.transform(pieces, lambda p: F.when(p.startswith("%"), F.substr(p, F.lit(2))).otherwise(F.hex(F.encode(p, "UTF-8"))))
    return F.when(~text.rlike("%(?![0-9A-Fa-f]{2})"), F.try_validate_utf8(F.unhex(F.array_join(as_hex, "")).cast("string")))


def searched_name(route: Column) -> Column:
    """The first ``name`` parameter of a route; NULL where there is none or it is empty."""
    query = F.regexp_extract(route, r"(?s)^[^?]*\?(.*)$", 1)
    pairs = F.transform(F.split(query, "&"), lambda p: F.struct(
        decoded(F.regexp_extract(p, "(?s)^[^=]*", 0)).alias("name"), decoded(F.regexp_extract(p, "(?s)^[^=]*=?(.*)$", 1)).alias("value")))
    named = F.filter(pairs, lambda p: (p["name"] == "name") & p["value"].isNotNull())
    return F.nullif(F.get(named, F.lit(0))["value"], F.lit(""))


def runs(characters: Column) -> Column:
    """Distinct runs of one to three neighbouring characters; NULL characters end a run."""
    def of(length: int) -> Column:
        return F.transform(characters, lambda _, i: F.concat(*(F.get(characters, i + k) for k in range(length))))

    return F.array_distinct(F.array_compact(F.concat(*map(of, range(1, RUN + 1)))))


def search_demand(log: DataFrame, colleges: DataFrame, users: DataFrame) -> DataFrame:
    """One row per distinct search (lower case): its requests and how many colleges and users it finds.

    ``%`` and ``_`` in a search are wildcards, and a backslash makes the next character literal.
    """
    searches = (log.where(F.col("method") == "GET").select("event_id", F.lower(searched_name(F.col("route"))).alias("search"))
                .where("search is not null").groupBy("search").agg(F.count_distinct("event_id").alias("requests")))
    tokens = F.regexp_extract_all(F.concat(F.lit("%"), "search", F.lit("%")), F.lit(r"(?s)\\.|."), F.lit(0))
    searches = searches.withColumn("_tokens", tokens)
    # LIKE refuses a backslash before an ordinary character.
    pattern = F.array_join(F.transform("_tokens", lambda t: F.when(t.rlike(r"(?s)^\\[^%_\\]"), F.substr(t, F.lit(2))).otherwise(t)), "")
    literals = F.transform("_tokens", lambda t: F.when(~t.isin("%", "_"), F.right(t, F.lit(1))))
    searches = cut_lineage(searches.select(
        "search", "requests", pattern.alias("pattern"), runs(literals).alias("runs"), (F.size("_tokens") - 2).alias("length"),
        F.size(F.filter("_tokens", lambda t: t == "_")).alias("any_one"), F.forall(
            F.slice(literals, F.lit(2), F.size("_tokens") - 2), lambda c: c.isNotNull()).alias("plain")))

    found = [F.sum(c).alias(c) for c in ("colleges_found", "users_found")]
    one, none = F.lit(1), F.lit(0)
    names = (colleges.select(F.lower("name").alias("name"), one.alias("colleges_found"), none.alias("users_found"))
             .unionByName(users.select(F.lower("name").alias("name"), none.alias("colleges_found"), one.alias("users_found"))))
    names = cut_lineage(names.where("name is not null").groupBy("name").agg(*found))
    postings = names.withColumn("run", F.explode(runs(F.split("name", ""))))
    index = cut_lineage(postings.groupBy("run").agg(*found, F.count(F.lit(1)).alias("names")))

    short = F.col("plain") & (F.col("length") <= RUN)
    # Spark takes exploded runs for no larger than the names and would send them all through its driver: these joins shuffle.
    counted = searches.where(short).withColumn("run", F.element_at("runs", -1)).join(index.hint("merge"), "run")
    # Wildcards alone ask for a least length.
    at_least = names.withColumn("any_one", F.explode(F.sequence(F.lit(0), F.char_length("name")))).groupBy("any_one").agg(*found)
    measured = searches.where(F.size("runs") == 0).join(at_least, "any_one")
    asked = searches.where(~short & (F.size("runs") > 0)).select("search", "pattern", F.explode("runs").alias("run"))
    # A run that no name has leaves its search without an answer.
    rarest = (asked.join(index.select("run", "names").hint("merge"), "run", "left").groupBy("search", "pattern")
              .agg(F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "run")).alias("least")).where("least.names > 0")
              .select("search", "pattern", F.col("least.run").alias("run")))
    compared = postings.join(rarest.hint("merge"), "run").where(F.expr("name LIKE pattern")).groupBy("search").agg(*found)
    answers = compared
    for part in (counted, measured):
        answers = answers.unionByName(part.select("search", "colleges_found", "users_found"))
    return searches.select("search", "requests").join(answers, "search", "left").fillna(0, ["colleges_found", "users_found"])
