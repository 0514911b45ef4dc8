"""Fingerprint groups against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyspark.llm import simhash
from tallyspark.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text: str | None, n: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [words[i : i + n] for i in range(len(words) - n + 1)] or ([words] if words else [])
    hashes = [xxh64_intdigest(b" ".join(g), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], most: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= most and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def corpus() -> list[tuple]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "ß", "Ω"]
    rows = []
    for i in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([1, 3, 4, 5, 80, 300]))]
        for copy in range(draw.choice([1, 1, 2, 5])):
            text = list(base)
            for _ in range(copy):
                text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows), " ".join(text).upper() if copy == 3 else "\n ".join(text), "x"))
    return [*rows, (900, None, None), (901, "", None), (902, " \t\n", None), (903, "a b", None), (904, "A  B", None)]


def test_groups_match_all_pairs(spark):
    rows = corpus()
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 4).collect()
    prints = {i: plain_fingerprint(t, 4) for i, t, _ in rows}
    assert {r.doc_id: r.fp % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 4)


@pytest.mark.parametrize("most, piece", [(1, 4096), (2, 4096), (4, 4096), (4, 8), (5, 4096)])
def test_no_link_is_lost(spark, monkeypatch, most, piece):
    """Chains of fingerprints that differ in exactly the allowed number of bits, in any place."""
    monkeypatch.setattr(simhash, "PIECE", piece)
    draw = random.Random(most)
    prints = []
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            prints.append(value)
            for bit in draw.sample(range(64), most + draw.choice([0, 0, 1])):
                value ^= 1 << bit
    values = np.unique(np.array(prints, dtype=np.uint64)).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), most)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups({v: v % 2**64 for v in values}, most)
    pairs = lambda g: {tuple(sorted(v for v in values if g(v) == k)) for k in map(g, values)}
    assert pairs(lambda v: roots.get(v, v)) == pairs(want.get)


def test_one_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(3, long, "a"), (1, long, "b"), (1, long, "b"), (7, "other text of some words here", "c"), (7, None, "d"), (None, long, "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.keep_one_of_each_group(docs, 5, 3)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.fp) for r in kept.collect()) == [(1, "b"), (7, "c"), (7, "d")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs, 4, 4).count() == 0
    assert simhash.keep_one_of_each_group(docs.withColumn("lead_id", F.lit(1)), 4, 4).count() == 0
