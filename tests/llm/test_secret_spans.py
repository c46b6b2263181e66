"""Secret spans against a plain scan.  All credentials are made up."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from tasklane.llm import secret_ownership
from tests.conftest import data_root

KINDS = {"assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                    r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
         "access": (r"AKIA[A-Z0-9]+", 20, 0), "hex": (r"[0-9a-f]+", 24, 0)}


def plain(text):
    spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, least, group)) in enumerate(KINDS.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_base_spans_of_all_documents(spark):
    root = data_root("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    for row in secret_ownership.secret_spans(spark, root).collect():
        base = plain(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(b.startswith(kind) for b in base) for kind in KINDS]
        assert set(base) <= set(row["spans"].split(",") if row["spans"] else [])


def test_text_with_very_many_matches(spark):
    pick = random.Random(2)
    word = lambda letters, n: "".join(pick.choices(letters, k=n))
    text = " ".join(pick.choice([word("0123456789abcdef", 30), word("ABCDEFGHabcdefgh0123456789", 24) + "Zz9", "é🎉", "token=abcdefg"])
                    for _ in range(100_000))
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    began = time.time()
    row = secret_ownership.scan_secrets(docs).select("base", F.size("live").alias("n_live")).first()
    assert time.time() - began < 120
    assert sorted(f"{s['kind']}:{s['start']}:{s['end']}" for s in row["base"]) == sorted(plain(text)) and row["n_live"] > 20_000
