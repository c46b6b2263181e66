"""Secret scan: patterns, and how many owners share each candidate.

Assigned passwords, access keys and long hexadecimal runs are always secrets.
Other random-looking tokens are candidates.  For each of them the whole corpus
is asked how many owners hold it: what many owners copied is a published example
or a checksum, what one or two own looks like a live credential and is reported
as well, in however many documents they repeat it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import free_name, read_table, stored

ASSIGN = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Pattern, least length of the judged group, and that group.
BASE_KINDS = {
    "assign": (ASSIGN, 6, 1),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
MAX_OWNERS = 2
MASK = "[SECRET]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, also where functions over arrays use it many times."""
    return F.transform(F.array(value), body)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into about as many pieces as each of them is long."""
    length = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.size(items) / length).cast("int") - 1, F.lit(0))),
                       lambda i: F.slice(items, i * length + 1, length))


def totals_before(numbers: Column) -> Column:
    """For every number of an array, the sum of those before it.

    Sums grow in an array that is copied at each step, so they are taken by
    block and then within blocks: both stay short in texts with many matches.
    """
    grow = lambda part, start: F.aggregate(part, F.array(start), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    total = lambda block: F.aggregate(block, F.lit(0), lambda sum_, n: sum_ + n)
    return let(let(numbers, in_blocks), lambda blocks: F.flatten(F.zip_with(
        blocks, let(grow(F.transform(blocks, total), F.lit(0)), lambda starts: F.slice(starts, 1, F.size(blocks))),
        lambda block, start: F.slice(grow(block, start), 1, F.size(block)))))


def find_spans(text: Column, kind: str, pattern: str, least: int, group: int) -> Column:
    """Array of (start, end, kind, value) of the pattern's leftmost matches, in code points.

    The pieces between the matches, from one split, give all positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)), lambda p: F.length(p))
    lengths = F.transform(whole, lambda m: F.length(m))
    pairs = F.arrays_zip(totals_before(F.zip_with(gaps, lengths, lambda g, n: g + n)).alias("before"), gaps.alias("gap"),
                         lengths.alias("length"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    placed = F.transform(F.filter(pairs, lambda p: F.length(p["value"]) >= least), lambda p: F.struct(
        (p["before"] + p["gap"]).alias("start"), (p["before"] + p["gap"] + p["length"]).alias("end"),
        F.lit(kind).alias("kind"), p["value"].alias("value")))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(
        F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, which are looked at block by block."""
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    blocks = F.transform(F.filter(let(F.array_sort(others), in_blocks), lambda block: F.size(block) > 0), lambda block: F.struct(
        block[0]["start"].alias("start"), F.array_max(F.transform(block, lambda b: b["end"])).alias("end"), block.alias("spans")))
    return let(blocks, lambda made: F.filter(spans, lambda s: ~F.exists(
        made, lambda block: overlap(s, block) & F.exists(block["spans"], lambda b: overlap(s, b)))))


def looks_random(value: Column) -> Column:
    """Upper case, lower case and digits, at least half of them different."""
    return (value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 12))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per document: ``base`` and ``live`` spans (start, end, kind, value).

    A candidate is live if at most ``max_owners`` owners hold it; a null owner
    counts as one of its own.  Null texts count as empty, repeated rows are all
    reported, an empty table gives an empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    base = F.concat(*[find_spans(text, kind, *how) for kind, how in BASE_KINDS.items()])
    found = stored(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                    F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("_owner"))
        .select(F.monotonically_increasing_id().alias("_row"), "_id", "_owner",
                base.alias("base"),
                F.filter(find_spans(text, "owned", CANDIDATE, 20, 0), lambda s: looks_random(s["value"])).alias("_more")))
    # Candidates that a base span already covers need no verdict.
    apart = apart_from(F.col("_more"), F.col("base"))
    candidates = (found.select("_row", "_owner", F.explode(apart).alias("span"))
                  .withColumn("_hash", F.sha2("span.value", 256)))
    # Counted in two steps, so that a token copied everywhere is summed up before it meets in one task.
    # Written first: with its size known, a small table spares the candidates a shuffle by token.
    live = stored(candidates.select("_hash", "_owner").distinct()
                  .groupBy("_hash").agg(F.count(F.lit(1)).alias("_owners"))
                  .filter(F.col("_owners") <= max_owners).select("_hash"))
    owned = (candidates.join(live, "_hash").groupBy("_row").agg(F.sort_array(F.collect_list("span")).alias("live")))
    # Spark takes the rows' numbers for no larger than their files and would send them all through its driver.
    return found.join(owned.hint("merge"), "_row", "left").select(
        F.col("_id").alias(id_col), "base", F.coalesce("live", F.array().cast(found.schema["base"].dataType)).alias("live"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """The documents with every base and live secret replaced by ``[SECRET]``; clean texts stay as they are.

    ``id_col`` tells documents apart.  Only documents with live tokens take part in the join.
    """
    scanned = scan_secrets(docs, id_col, text_col, owner_col)
    # Written first: its size is then known, and a small table spares the texts a shuffle.
    key, tokens_held = free_name(docs, "_id"), free_name(docs, "_live")
    live = stored(scanned.filter(F.size("live") > 0).groupBy(F.col(id_col).alias(key))
                  .agg(F.array_distinct(F.flatten(F.collect_list("live.value"))).alias(tokens_held)))
    text = F.col(text_col)
    pieces, tokens = F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    masked = F.array_join(F.zip_with(pieces, tokens, lambda p, t: F.concat(
        p, F.when(t.isNull(), "").when(F.array_contains(tokens_held, t), MASK).otherwise(t))), "")
    text = F.when(F.col(tokens_held).isNotNull(), masked).otherwise(text)
    text = F.regexp_replace(text, r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
                            r"[A-Za-z0-9+/_.=-]{6,}", f"$1{MASK}")
    text = F.regexp_replace(F.regexp_replace(text, r"AKIA[A-Z0-9]{16,}", MASK), r"[0-9a-f]{24,}", MASK)
    joined = docs.join(live, docs[id_col] == live[key], "left")
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def _digest(spans: Column) -> Column:
    """``kind:start:end`` by start, then by kind in the order of the patterns."""
    order = F.create_map(*[F.lit(x) for i, k in enumerate([*BASE_KINDS, "owned"]) for x in (k, i)])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Scan every row of ``documents``; its source owns a document."""
    spans = scan_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(_digest(F.col("base")), 256).alias("base_sha256"),
                        _digest(F.concat("base", "live")).alias("spans"))
