"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from tasklane.llm.spelling_variants import group_spellings, neighbours

SCHEMA = "doc_id long, text string, word string, id string, n string"


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best
    rows = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(rows)


def test_groups_match_all_pairs(spark):
    pick = random.Random(4)
    texts = [None, "", "123 _ Ω", "aaaaaa aaaaa aaaaaaa " * 4, "Straße, STRASSE straßen; été", "z" * 30_000 + " " + "z" * 30_001]
    texts += [texts[-1]] * 3
    for word in ("letter", "house", "bookkeeper", "élève", "aabbaab"):
        for _ in range(60):
            edited = list(word)
            for _ in range(pick.choice((0, 0, 1, 1, 2))):
                place = pick.randrange(len(edited))
                edited[place:place + pick.randrange(2)] = pick.choice(("", "a", "é", "b"))
            texts.append(" ".join(["".join(edited)] * pick.choice((1, 3, 7, 20))))
    docs = spark.createDataFrame([(n, t, "x", "y", "z") for n, t in enumerate(texts)], SCHEMA)
    got = sorted(map(tuple, group_spellings(docs).collect()))
    assert got == expected(texts) and any(r[1] and r[1] != r[2] for r in got)
    assert group_spellings(docs.filter("doc_id < 0")).count() == 0


def test_each_neighbour_once(spark):
    words = [(n, w, 1) for n, w in enumerate(("aab", "ab", "aaab", "abb", "b", "a", "ba"))]
    pairs = [(r["id"], r["near_id"]) for r in neighbours(spark.createDataFrame(words, "id long, word string, n long")).collect()]
    assert sorted(pairs) == [(a, b) for a, v, _ in words for b, w, _ in words if one_apart(v, w)]
