"""URL filter: a weighted vocabulary of terms, overruled by rules on hosts and paths.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass.  A
term counts where no letter or digit touches it.  One strict term blocks the
URL, as do several different soft terms.  Rules such as ``example.com/en/`` come
first: the longest one that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklane.llm.storage import read_table

# Terms in English, German, French and Spanish, spelled as in addresses, without accents.
STRICT_TERMS = (
    "porn", "xxx", "casino", "viagra", "escort", "hentai", "malware", "phishing", "warez", "adult",
    "porno", "pornografie", "erotik", "kasino", "gluecksspiel", "raubkopie", "raubkopien",
    "pornographie", "erotique", "prostituee", "contrefacon",
    "pornografia", "erotico", "erotica", "prostitutas", "tragaperras",
)
SOFT_TERMS = (
    "free", "bet", "bets", "win", "cheap", "pills", "spam", "farm", "ads", "track", "click", "bonus", "poker", "loan",
    "loans", "deal", "deals", "pharmacy", "seo", "torrent", "crack", "keygen",
    "gratis", "kostenlos", "wette", "wetten", "gewinn", "gewinnspiel", "billig", "kredit", "kredite", "rabatt", "apotheke",
    "werbung", "pillen", "gutschein",
    "gratuit", "gratuite", "gagner", "pari", "credit", "remise", "pharmacie", "publicite", "pilules", "promo",
    "apuesta", "apuestas", "ganar", "barato", "baratos", "prestamo", "prestamos", "descuento", "farmacia", "publicidad",
    "pastillas",
)
MIN_SOFT = 2

# Verdict, host and path of each rule.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_terms(urls: pd.Series, automaton: ahocorasick.Automaton) -> pd.DataFrame:
    """Different strict and soft terms in each URL."""
    rows = []
    for url in urls.fillna("").str.lower():
        found: dict[bool, set[str]] = {True: set(), False: set()}
        for end, (term, strict) in automaton.iter(url):
            start = end - len(term) + 1
            if not url[max(start - 1, 0):start].isalnum() and not url[end + 1:end + 2].isalnum():
                found[strict].add(term)
        rows.append((len(found[True]), len(found[False])))
    return pd.DataFrame(rows, columns=["n_strict", "n_soft"], dtype="int64")


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, min_soft: int = MIN_SOFT,
               rules: Sequence[tuple[str, str, str]] = HOST_RULES) -> DataFrame:
    """One row per page: host, path, the deciding rule if any, verdict and term counts.

    A null URL, or one without ``://``, has an empty host and path, so no rule
    fits it; its terms still count.  Repeated rows stay; an empty table gives an
    empty result.  Other columns are ignored, whatever their names.
    """
    terms = [(t, False) for t in soft] + [(t, True) for t in strict]

    @F.pandas_udf("n_strict long, n_soft long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, is_strict in terms:
            automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        for urls in batches:
            yield count_terms(urls, automaton)

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    out = (pages.select(F.col(id_col), F.col(url_col).alias("_url"))
           .withColumn("_terms", counts("_url"))
           .withColumn("host", F.translate(F.coalesce(F.regexp_extract("_url", parts, 1), F.lit("")), UPPER, LOWER))
           .withColumn("path", F.coalesce(F.regexp_extract("_url", parts, 2), F.lit(""))))
    rule = verdict = F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    by_terms = F.when((F.col("_terms.n_strict") > 0) | (F.col("_terms.n_soft") >= min_soft), "block").otherwise("allow")
    return out.select(id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_terms).alias("verdict"),
                      "_terms.n_strict", "_terms.n_soft")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, root, "pages"))
