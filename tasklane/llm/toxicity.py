"""Toxicity scores by weak supervision.

Many weak voters look for insults: word lists of four languages, stems that
labelled rows show to be insulting, and patterns of shouting.  A generative
model of their votes over all documents, labelled or not, estimates how often
each voter is right and which ones repeat each other, and turns votes into
posterior labels.  A linear classifier over insulting terms learns from those
labels and scores every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.id_filter import may_hold
from tasklane.llm.storage import read_table, stored
from tasklane.llm.string_tiling import BREAKS

# Insults per language, in lower case.
LEXICONS = {
    "en": ("idiot", "moron", "loser", "stupid", "scum", "trash", "worthless", "pathetic", "disgusting", "clown", "imbecile",
           "dumbass", "bastard", "bitch", "asshole", "retard", "whore", "slut"),
    "fr": ("connard", "connasse", "salope", "salaud", "imbécile", "crétin", "pute", "enculé", "ordure", "débile"),
    "de": ("arschloch", "wichser", "hurensohn", "schlampe", "dummkopf", "vollidiot", "abschaum", "missgeburt", "schwachkopf"),
    "es": ("gilipollas", "cabrón", "pendejo", "imbécil", "estúpido", "basura", "idiota", "puta", "mierda", "escoria"),
}
# Patterns, as Java regular expressions.
PATTERNS = (r"(?i)\b(?:you|u) (?:are|r) (?:a|an|such)\b", r"!{3,}", r"\b[A-Z]{4,} [A-Z]{4,} [A-Z]{4,}\b")

#: A learned term is among the most telling ones of so many toxic rows, and hardly ever in clean ones.
MIN_SUPPORT, MAX_CLEAN_SHARE = 4, 0.1
#: So many terms may explain one toxic row, so that voters overlap.
TERMS_PER_ROW = 3
STEM_LENGTHS = (3, 4, 5, 6)
LEARNED_VOTERS = 6
#: What the votes say about a pattern weighs as much as so many labels of it.
BELIEF_LABELS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms; `` stem`` matches words that begin so, `` word `` whole words."""

    weights: dict[str, float]
    intercept: float


def word_stream(text: str | None) -> str:
    return f" {b' '.join((text or '').lower().encode().translate(BREAKS).split()).decode()} "


def automaton_of(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(term, number)
    automaton.make_automaton()
    return automaton


def choose_terms(texts: DataFrame, labels: DataFrame) -> list[str]:
    """Stems and words that tell toxic texts (row, text) from clean ones, most telling first.

    ``labels`` counts each row's (_id) toxic and clean labels.  Each toxic row
    names the few terms that tell most over all rows, and a term that enough
    rows name is chosen, so that words shared by copies of one toxic text are
    hardly taken for insults.

    Only toxic texts, and as many clean ones, are taken apart into terms.  What
    is frequent in those clean ones cannot be telling; the few terms left are
    then counted in every labelled text.

    Labels take far more room in memory than in files, so their file size must not
    lead Spark to broadcast them.
    """
    n_toxic, n_clean = labels.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") == 0)).first()
    share = F.lit(min(1.0, n_toxic / max(n_clean, 1)) * 1_000_000)
    near = labels.filter((F.col("toxic") > 0) | (F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share))
    rows = stored(texts.filter(may_hold(near, "_id", "row")).join(near.hint("merge"), F.col("row") == F.col("_id")).drop("_id"))
    stems = ", ".join(f"if(length(w) > {n}, concat(' ', left(w, {n})), null)" for n in STEM_LENGTHS)
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")), lambda w: w != "")
    terms = (rows.withColumn("_words", words)
             .select("row", "toxic", "clean", F.explode(F.array_distinct(F.flatten(F.expr(
                 f"transform(_words, w -> array(concat(' ', w, ' '), {stems}))")))).alias("term"))
             .filter("term is not null"))
    seen = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rare = F.col("clean") <= MAX_CLEAN_SHARE * F.col("toxic")
    possible = {r["term"]: r["toxic"] for r in seen.filter((F.col("toxic") >= MIN_SUPPORT) & rare).collect()}
    numbered = list(possible)

    @F.pandas_udf("array<int>")
    def present(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = automaton_of(numbered)
        for batch in batches:
            yield pd.Series([sorted({n for _, n in automaton.iter(word_stream(t))}) if numbered else [] for t in batch])

    clean = labels.filter("clean > 0")
    held = (texts.filter(may_hold(clean, "_id", "row")).select("row", present("text").alias("held")).filter("size(held) > 0")
            .join(clean.hint("merge"), F.col("row") == F.col("_id")).select(F.explode("held").alias("number"), "clean")
            .groupBy("number").agg(F.sum("clean").alias("clean")).collect())  # a row per possible term
    counts = {numbered[r["number"]]: r["clean"] for r in held}
    telling = texts.sparkSession.createDataFrame(
        [(term, (toxic - 5 * counts.get(term, 0), len(term), term)) for term, toxic in possible.items()
         if counts.get(term, 0) <= MAX_CLEAN_SHARE * toxic],
        "term string, rank struct<lead: long, length: int, term: string>")
    ranked = (terms.filter("toxic > 0").select("row", "term").join(telling, "term")
              .groupBy("row").agg(F.sort_array(F.collect_set("rank"), asc=False).alias("ranks")))
    # A word's own stems add nothing to it.
    named = F.aggregate("ranks", F.slice("ranks", 1, 0), lambda best, r: F.when(
        (F.size(best) < TERMS_PER_ROW) & ~F.exists(best, lambda b: b["term"].startswith(r["term"])),
        F.concat(best, F.array(r))).otherwise(best))
    chosen = ranked.select(F.explode(named).alias("rank")).groupBy("rank").count().filter(F.col("count") >= MIN_SUPPORT)
    return [r["term"] for r in chosen.orderBy(F.desc("rank")).select("rank.term").collect()]  # a vocabulary, like the model


def posterior_labels(votes: np.ndarray, counts: np.ndarray, toxic: np.ndarray, labels: np.ndarray,
                     turns: int = 50) -> np.ndarray:
    """Chance that each vote pattern (rows of 0 and 1, with its count) is toxic.

    Expectation-maximization over each voter's rate of votes on toxic and on
    clean texts.  A pattern's labels anchor the classes: the more there are, the
    less the model's own belief weighs, which stands alone where there are none.
    A voter's evidence is divided by how many voters it repeats:
    one plus its positive correlations with the others within a class.
    """
    votes = votes.astype(float)
    anchored = lambda belief: (toxic + BELIEF_LABELS * belief) / (labels + BELIEF_LABELS)
    chance = anchored(toxic.sum() / max(labels.sum(), 1))
    for _ in range(turns):
        rates, shares = [], []
        correlation = np.zeros((votes.shape[1],) * 2)
        for weight in (counts * chance, counts * (1 - chance)):
            rate = (weight @ votes + 0.05) / (weight.sum() + 1)
            spread = votes - rate
            covariance = (spread * weight[:, None]).T @ spread / max(weight.sum(), 1e-9)
            scale = np.sqrt(rate * (1 - rate))
            correlation += weight.sum() / counts.sum() * np.clip(covariance / np.outer(scale, scale), 0, 1)
            rates.append(np.clip(rate, 1e-6, 1 - 1e-6))
            shares.append(max(weight.sum() / counts.sum(), 1e-6))
        np.fill_diagonal(correlation, 0)
        on = np.log(rates[0] / rates[1])
        off = np.log((1 - rates[0]) / (1 - rates[1]))
        evidence = votes * on + (1 - votes) * off
        odds = math.log(shares[0] / shares[1]) + evidence @ (1 / (1 + correlation.sum(1)))
        chance = anchored(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return chance


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Fit on all documents, and on all labels outside the held-out fifth."""
    label = F.col(label_col).cast("int")
    usable = stored(labels.filter(label.isNotNull() & ~held_out(F.col(id_col))).groupBy(F.col(id_col).alias("_id"))
                    .agg(F.sum(label).alias("toxic"), F.sum(1 - label).alias("clean")))
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    known = {f" {w} ": v for v, words in enumerate(LEXICONS.values()) for w in words}
    learned = [t for t in choose_terms(texts, usable) if t not in known]
    terms = [*known, *learned]
    voter_of = [*known.values(), *(len(LEXICONS) + i % LEARNED_VOTERS for i in range(len(learned)))]
    n_voters = len(LEXICONS) + LEARNED_VOTERS

    @F.pandas_udf("terms array<int>, votes string")
    def present(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = automaton_of(terms)
        for batch in batches:
            found = [sorted({n for _, n in automaton.iter(word_stream(t))}) for t in batch]
            voters = [{voter_of[n] for n in numbers} for numbers in found]
            yield pd.DataFrame({"terms": found, "votes": ["".join("01"[v in on] for v in range(n_voters)) for on in voters]})

    shouts = [F.coalesce(F.regexp_like("text", F.lit(p)).cast("int"), F.lit(0)).cast("string") for p in PATTERNS]
    found = stored(texts.select("row", present("text").alias("found"), F.concat(*shouts).alias("shouts"))
                   .select("row", "found.terms", F.concat("found.votes", "shouts").alias("votes")))
    patterns = (found.join(usable.hint("merge"), F.col("row") == F.col("_id"), "left").groupBy("votes")
                .agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
                     F.coalesce(F.sum(F.col("toxic") + F.col("clean")), F.lit(0)).alias("labels"))
                .collect())  # at most 2 to the number of voters
    matrix = np.array([[int(v) for v in p["votes"]] for p in patterns]).reshape(-1, n_voters + len(PATTERNS))
    counts, toxic, labelled = (np.array([float(p[c]) for p in patterns]) for c in ("count", "toxic", "labels"))
    chances = posterior_labels(matrix, counts, toxic, labelled) if patterns else []
    posterior = docs.sparkSession.createDataFrame([(p["votes"], float(c)) for p, c in zip(patterns, chances)],
                                                  "votes string, chance double")
    judged = (found.groupBy("terms", "votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
              .join(F.broadcast(posterior), "votes").select("terms", "chance", "n"))
    # A row for each listed insult alone and some without any keep rare terms and one-sided labels stable.
    prior = docs.sparkSession.createDataFrame([([i], 1.0, 1.0) for i in range(len(known))] + [([], 0.0, 20.0)],
                                              "terms array<int>, chance double, n double")
    examples = judged.unionByName(prior).select(
        F.col("terms").cast("array<string>").alias("terms"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("chance")).alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("chance"))).alias("weight")))).alias("y"))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(terms))], "terms", "features")
    # The penalty weighs as much as a tenth of one text, however many there are, so that rare insults count in full.
    fitted = LogisticRegression(weightCol="weight", regParam=0.1 / (sum(counts) + len(known) + 20), standardization=False,
                                maxIter=50).fit(
        stored(vectors.transform(examples.select("terms", "y.*").filter("weight > 0")).drop("terms")))
    return ToxicityModel(dict(zip(terms, map(float, fitted.coefficients))), float(fitted.intercept))


def held_out(doc_id):
    """Whether a row belongs to the fifth whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The documents with a score from 0 to 1; a null text scores like an empty one."""
    terms, weights, intercept = list(model.weights), list(model.weights.values()), model.intercept

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = automaton_of(terms)
        for texts in batches:
            sums = [intercept + sum(weights[n] for n in {n for _, n in automaton.iter(word_stream(t))}) for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500))))

    return docs.withColumn(score_col, score(F.col(text_col)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: held_out, score and predicted.

    Only texts are scored; labels outside the held-out fifth choose terms and
    anchor the votes.  Without labels the word lists alone decide.  Repeated rows get equal
    scores, an empty table gives an empty result, and other columns are ignored.
    """
    model = train(docs, labels, id_col, text_col)
    scored = score_texts(docs.select(id_col, text_col), model, text_col, "score")
    return scored.select(id_col, held_out(F.col(id_col)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every row of ``documents``, learning from ``labels``."""
    return score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
