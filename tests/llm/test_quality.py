"""Surface counts against a plain count, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyspark.llm import quality as Q
from tallyspark.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    triples = Counter(zip(words, words[1:], words[2:]))
    repeats = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeats))


def test_surface_counts():
    draw = random.Random(8)
    texts = ["".join(draw.choice(["a", "b ", "é", "\n", "a b a b\n", " ", "#", "\u3000", "\t"]) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [None, "", "\n", "a b", "x " * 5000, "a b c", "a b c", "y" * 3_000_000]
    found = Q.surface_counts(Texts(pa.array(texts)))
    assert list(zip(*(found[c].tolist() for c in Q.COUNTS))) == [plain(t) for t in texts]


def test_junk_is_rejected(spark):
    draw = random.Random(9)
    syllables = ["the", "ran", "lo", "mi", "ter", "ös", "ka"]
    clean = lambda: " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(120))
    junk = lambda: " ".join("".join(draw.choices("#$%&XQZ0123", k=6)) for _ in range(120))
    rows = [(i, clean() if i % 4 else junk(), i) for i in range(200)] + [(900, None, 1), (901, "too short", 2), (None, clean(), 3), (902, "one two three four " * 40, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, verdict int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(80)] + [(None, 1), (1, 1)], "doc_id long, quality int")
    kept = Q.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 4} | {None}
    assert Q.keep_good(docs.limit(0), labels).count() == 0
    assert not Q.log_ratios(Q.gram_counts(docs, docs["doc_id"] < 0)).any()
    assert np.isfinite(Q.log_ratios(Q.gram_counts(docs, docs["doc_id"] < 9))).all()
