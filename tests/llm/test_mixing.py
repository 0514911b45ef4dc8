"""The mix meets its targets with whole copies. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import mixing as M


def plain_targets(sizes, weights, most):
    """Share all words by weight, and share again what lies above a limit until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_copies(spark):
    draw = random.Random(6)
    rows = []
    for source, n in (("b", 900), ("a", 200), (None, 100), ("é", 60), ("tiny", 3), ("void", 2)):
        rows += [(len(rows) + i, source, None if source == "void" else "w " * int(draw.paretovariate(1.2) * 5 % 900 + 1)) for i in range(n)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a", "some words")], "doc_id long, source string, text string")
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    want = plain_targets(sizes, (1, 2, 3), 3.0)
    mix = M.mix_sources(docs).collect()
    assert sorted((r.doc_id, r["source"], r.size, r.copies) for r in M.mix_sources(docs).where("doc_id < 300").collect()) == sorted(
        (r.doc_id, r.source, r.size, r.copies) for r in mix if r.doc_id is not None and r.doc_id < 300)
    assert all(0 <= r.copies <= 3 for r in mix)
    taken = defaultdict(int)
    for r in M.take_mix(docs).collect():
        taken[r.source] += len((r.text or "").split())
    for source, target in want.items():
        key = "1" if source is None else "0" + source
        assert all(r.target == pytest.approx(target) for r in mix if r.source == key)
        assert taken[source] == pytest.approx(target, rel=0.01, abs=3)


@pytest.mark.parametrize("sizes, share", [({2_000_000: 1, 100: 10_000}, 1 / 6), ({300_000: 20, 250: 30_000}, 0.2), ({10**9: 1, 1: 1000}, 1e-7), ({10**9: 1, 1: 10**9}, 2.9), ({7: 3}, 0.5)])
def test_sources_with_very_long_texts_meet_their_target(spark, sizes, share):
    words = sum(s * n for s, n in sizes.items())
    counts = spark.createDataFrame([("a", s, n) for s, n in sizes.items()], "source string, size long, n long")
    targets = spark.createDataFrame([("a", words, words * share)], "source string, source_size long, target double")
    rated = counts.join(M.solve_tilts(counts, targets), "source").join(targets, "source").withColumn("rate", M._rate(3.0))
    assert rated.agg(F.sum(F.expr("n * size * rate"))).first()[0] == pytest.approx(words * share, rel=1e-5)


def test_unmet_target_is_an_error():
    with pytest.raises(ArithmeticError):
        M.find_tilt(np.array([1.0]), np.array([5.0]), 1.0, 20.0, 3.0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string, size int")
    assert M.take_mix(docs).columns == docs.columns
    assert M.take_mix(docs).count() == 0


def test_each_document_has_its_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(M, "REPEAT_AT_ONCE", 2)
    rows = [(1, "a", "one two")] * 5 + [(1, "a", "three four"), (2, "a", None), (None, "b", "w " * 9), (None, "b", "w " * 9), (3, None, "w")]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    found = M.mixed_documents(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == sorted((d or 0, len((t or "").split())) for d, _, t in rows)
    assert all(r.taken == r.size * r.copies <= 3 * r.size for r in found)
