"""Repeated passages against a plain count of all substrings. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import repeats as R


def plain(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((len(t), sum(gone), len(gone.replace(b"\0", b" ").split()), bytes(c for c, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [20, 200])
def test_removed_bytes_match_plain_count(spark, monkeypatch, length):
    draw = random.Random(length)
    word = lambda n: "".join(draw.choices("abcdé \n", k=n))
    shared = [word(draw.randrange(length // 2, 3 * length)) for _ in range(12)]
    texts = ["".join(draw.choice([word(draw.randrange(2 * length)), draw.choice(shared)]) for _ in range(draw.randrange(8))) for _ in range(150)]
    texts += [None, "", "x" * (length - 1), "x" * length, "y" * (5 * length), "ab" * (3 * length), texts[0], *[shared[0] + word(9) for _ in range(300)]]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # so that groups go on over several batches
    docs = spark.createDataFrame(list(enumerate(texts)), "kept long, text string").repartition(4)
    got = {r.kept: tuple(r.kept_) for r in R.without_repeats(docs, length).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain([(t or "").encode() for t in texts], length)
    assert {i: (*r[:3], bytes(r[3])) for i, r in got.items()} == dict(enumerate(want))


def test_common_phrase_is_spread_over_keys(spark, monkeypatch):
    draw = random.Random(3)
    word = lambda n: "".join(draw.choices("abcdé \n", k=n))
    phrase, passage = word(90), word(150)
    texts = [word(150) + phrase + draw.choice([word(150), passage]) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    suffixes = F.when(F.col("part").isNull(), 1).otherwise(F.length("part") - 199)
    most = lambda: R.suffix_rows(docs, 200).where("end is null").groupBy("key").agg(F.sum(suffixes).alias("n")).agg(F.max("n")).first()[0]
    assert most() > 500
    monkeypatch.setattr(R, "CROWDED", 500)
    assert most() <= 500
    got = {r.doc_id: (*r.kept[:3], bytes(r.kept[3])) for r in R.without_repeats(docs, 200).collect()}
    assert got == dict(enumerate(plain([t.encode() for t in texts], 200)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("extra", F.lit(1))
    assert R.without_repeats(docs, 200).count() == 0
