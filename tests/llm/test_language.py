"""Language-model scores against a plain context tree. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import language as L


def decisions(text: str | None):
    """Every binary decision of a text: the bytes before, the bits so far and the bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    data = L.END * L.DEPTH + b" ".join([*words, L.END])
    for i in range(L.DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        yield from ((data[i - L.DEPTH : i], bits[:k], int(bits[k])) for k in range(8))


def plain_model(texts: list):
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in texts:
        for before, known, bit in decisions(text):
            for depth in range(L.DEPTH + 1):
                context = before[L.DEPTH - depth :]
                counts[context, known][bit] += 1
                if depth:
                    longer[context[1:], known].add(context)

    def estimate(zeros, ones):
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - 2 * math.lgamma(0.5) - math.lgamma(zeros + ones + 1)

    explained, share = {}, {}
    for context, known in sorted(counts, key=lambda c: -len(c[0])):
        own = estimate(*counts[context, known])
        if len(context) < L.DEPTH:
            below = sum(explained[deeper, known] for deeper in longer[context, known])
            together = np.logaddexp(own, below) - math.log(2)
            share[context, known] = math.exp(own - math.log(2) - together)
            own = together
        explained[context, known] = own

    def chance(before, known, bit, depth=0):
        here = before[L.DEPTH - depth :], known
        if here not in counts:
            return 0.5 if not depth else None
        own = (counts[here][bit] + 0.5) / (sum(counts[here]) + 1)
        deeper = chance(before, known, bit, depth + 1) if depth < L.DEPTH else None
        return own if deeper is None else share[here] * own + (1 - share[here]) * deeper

    return lambda text: sum(math.log10(chance(*d)) for d in decisions(text))


def corpus() -> list[tuple]:
    draw = random.Random(3)
    words = ["the", "The", "cat", "catalogue", "sat", "élan", "mat", "日本", "a", "on"]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60))) + draw.choice(["", " ", "\n\t"]), i % 4 > 0, "x") for i in range(80)]
    return [*rows, *rows[:9], (None, "the cat", None, None), (100, None, True, "x"), (101, "", False, "x"), (102, " \n ", True, "x"), (103, "zebra \0 Q", False, "x")]


@pytest.mark.parametrize("block, lane", [(24 << 20, 1024), (500, 3)])
def test_scores_match_a_plain_tree(spark, monkeypatch, block, lane):
    monkeypatch.setattr(L, "BLOCK_BYTES", block)
    monkeypatch.setattr(L, "CHUNK_BYTES", min(block, L.CHUNK_BYTES))
    monkeypatch.setattr(L, "LANE", lane)
    rows = corpus()
    docs = spark.createDataFrame(rows, "id long, text string, learn boolean, score string")
    got, model = L.with_scores(docs, F.col("learn"))
    assert got.columns == ["id", "learn", "score", "n_tokens", "n_known", "base_score", "score_"]
    training = [t for _, t, learn, _ in rows if learn]
    tokens = lambda t: [*"".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").encode().split(), L.END]
    counts = Counter(w for t in training for w in tokens(t))
    total = sum(counts.values())
    score = plain_model(training)
    assert model.tokens == total
    want = sorted((str(i), len(tokens(t)), sum(w in counts for w in tokens(t)),
                   sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), score(t)) for i, t, _, _ in rows)
    found = sorted((str(r.id), r.n_tokens, r.n_known, r.base_score, r.score_) for r in got.collect())
    assert [w[:3] for w in want] == [f[:3] for f in found]
    assert np.allclose([w[3:] for w in want], [f[3:] for f in found], rtol=1e-6)


@pytest.mark.parametrize("learn", [True, False])
def test_tables_without_rows_or_training_texts(spark, learn):
    docs = spark.createDataFrame([(1, "one word"), (2, None)], "id long, text string")
    assert L.with_scores(docs.limit(0), F.lit(learn))[0].count() == 0
    rows = L.with_scores(docs, F.lit(learn))[0].orderBy("id").collect()
    assert [r.n_known for r in rows] == ([3, 1] if learn else [0, 0])
    if not learn:
        assert math.isclose(rows[1].score, 8 * math.log10(0.5), rel_tol=1e-6) and rows[1].base_score == 0


def test_a_very_long_text_costs_its_parts(spark):
    docs = spark.createDataFrame([(1, "ab " * 2_000_000), (2, "ab")], "id long, text string")
    rows = L.with_scores(docs, F.col("id") == 1)[0].orderBy("id").collect()
    assert rows[0].n_tokens == rows[0].n_known == 2_000_001 and -100 < rows[0].score < 0


def test_held_out_texts_are_less_surprising_than_by_counts(spark):
    draw = random.Random(6)
    phrases = [" ".join(draw.choices([f"w{i}" for i in range(300)], k=5)) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(phrases, k=20))) for i in range(300)], "id long, text string")
    sums = L.with_scores(docs, F.col("id") % 5 > 0)[0].where("id % 5 = 0").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.5 * sums[1]
