"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs misjudge sources whose normal text is unusual.  Here every
(language, source) group gets its own upper fences, read from KLL quantile
sketches of its documents' measures: the 75th percentile plus a multiple of
the spread between median and 75th percentile, and a floor on that spread so
that uniform groups reject nothing.  Sketches merge, so languages and the whole
corpus have fences too.  The fewer documents a group has, the closer its fence lies to
its language's, and that of a small language to the corpus's; none switches at a size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Measures judged by the fences, with the least spread that each is given.
MEASURES = {
    "symbol_share": 0.01,
    "dup_line_share": 0.1,
    "repeat_share": 0.05,
    "capital_share": 0.1,
    "mark_share": 0.03,
    "word_length": 1.0,
}
SPREADS = 4.0
#: A group of so many documents counts as much as its language does.
EVEN_GROUP = 100


def _words(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of each whole text; null counts as empty.

    ``n_repeat_words`` counts the words inside five-word windows that occur at
    least twice in the text.  Windows are compared by 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    grams = F.when(F.size("_words") >= WINDOW, F.expr(
        f"transform(sequence(0, size(_words) - {WINDOW}), i -> xxhash64("
        + ", ".join(f"_words[i + {k}]" for k in range(WINDOW)) + "))")).otherwise(F.array().cast("array<bigint>"))
    # Sorted with their places, equal windows are neighbours.
    repeated = F.expr("""array_sort(flatten(transform(
        filter(sequence(1, size(_sorted) - 1), i -> _sorted[i].h = _sorted[i - 1].h),
        i -> array(_sorted[i - 1].i, _sorted[i].i))))""")
    covered = F.expr(f"""aggregate(_places, named_struct('end', 0, 'n', 0L),
        (a, p) -> named_struct('end', p + {WINDOW}, 'n', a.n + p + {WINDOW} - greatest(a.end, p)), a -> a.n)""")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs
            .withColumn("_words", _words(text))
            .withColumn("_grams", grams)
            .withColumn("_lines", lines)
            .withColumn("_repeats", F.size(F.array_distinct("_grams")) < F.size("_grams"))
            .withColumn("_sorted", F.when(F.col("_repeats"), F.array_sort(
                F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
            .withColumn("_places", F.when(F.col("_repeats"), repeated))
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.regexp_replace(text, BLANKS, "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("_capitals", F.length(F.regexp_replace(text, r"[^A-Z]+", "")))
            .withColumn("_marks", F.length(F.regexp_replace(text, r"[^!?#*$%&|<>{}\[\]=~^_\\]+", "")))
            .withColumn("_n_lines", F.size("_lines"))
            .drop("_words", "_grams", "_lines", "_repeats", "_sorted", "_places"))


def fences(measured: DataFrame, group_cols: tuple[str, str], even_group: int = EVEN_GROUP,
           spreads: float = SPREADS) -> DataFrame:
    """Upper fence of each measure, per pair of the two group columns."""
    outer = group_cols[0]
    groups = measured.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    merged = [F.kll_merge_agg_double(m).alias(f"{m}_up") for m in MEASURES]
    by_outer = groups.groupBy(F.col(outer).alias("_outer")).agg(F.sum("_n").alias("_n_up"), *merged)
    overall = groups.agg(F.struct(*merged).alias("_all"))
    joined = groups.join(by_outer, F.col(outer).eqNullSafe(F.col("_outer"))).withColumn("_all", overall.scalar())

    def fence(sketch: str, least: float) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.5, 0.75))
        return high + spreads * F.greatest(high - middle, F.lit(least))

    def blended(own: Column, size: str, wider: Column) -> Column:
        return (own * F.col(size) + wider * even_group) / (F.col(size) + even_group)

    out = [blended(fence(name, least), "_n", blended(fence(f"{name}_up", least), "_n_up", fence(f"_all.{name}_up", least)))
           .alias(f"{name}_fence") for name, least in MEASURES.items()]
    return joined.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(group_cols)], *out)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: tuple[str, str] = ("lang", "source"), even_group: int = EVEN_GROUP) -> DataFrame:
    """One row per document: its counts, the fixed base rules and the verdict ``kept``.

    Texts under ten words, or with over a fifth of their words in repeated
    windows, fail the base rules; the rest are kept if no measure lies above
    its group's fence.  Null texts count as empty; null languages or sources
    form groups of their own.  Repeated rows are judged alike, an empty table
    gives an empty result, and other columns are ignored.
    """
    groups = [F.col(c).cast("string").alias(f"_g{i}") for i, c in enumerate(group_cols)]
    counted = measure(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), *groups), "_text")
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = stored(counted.select(
        "_id", "_g0", "_g1", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < MIN_WORDS)
         | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / words).alias("repeat_share"),
        (F.col("_capitals") / chars).alias("capital_share"),
        (F.col("_marks") / chars).alias("mark_share"),
        (F.col("word_chars") / words).alias("word_length")))
    limits = fences(measured.filter(~F.col("base_failed")), ("_g0", "_g1"), even_group)
    within = F.lit(True)
    for name in MEASURES:
        within = within & F.coalesce(F.col(name) <= F.col(f"{name}_fence"), F.lit(True))
    judged = measured.join(
        limits, measured["_g0"].eqNullSafe(limits["_0"]) & measured["_g1"].eqNullSafe(limits["_1"]), "left")
    return judged.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every row of ``documents`` by its language's and source's thresholds."""
    return judge_quality(read_table(spark, root, "documents"))
