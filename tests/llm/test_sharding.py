"""Shards keep equal texts together and are as even as such groups allow. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from tallyspark.llm import sharding as S


def test_capacity_is_the_smallest_that_fits():
    draw = random.Random(2)
    for _ in range(200):
        sizes = [draw.choice([0, 1, 5, 30]) for _ in range(draw.randrange(0, 9))]
        shards = draw.randrange(1, 5)

        def best(rest, left):
            return sum(rest) if left == 1 else min(max(sum(rest[:i]), best(rest[i:], left - 1)) for i in range(len(rest) + 1))

        capacity = S.smallest_capacity(sizes, shards)
        assert capacity == best(sizes, shards)
        cuts = [0, *S.cut(sizes, shards), len(sizes)]
        assert cuts == sorted(cuts) and len(cuts) == shards + 1
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == capacity


def test_shards_and_slots(spark):
    draw = random.Random(4)
    texts = [draw.choice(["", None, "same é", "x" * draw.randrange(900), str(draw.random())]) for _ in range(600)]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = S.with_slots(S.with_shards(docs, 7)).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i // 2, t or "") for i, t in enumerate(texts))
    places, slots, sizes = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        places[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert all(len(s) == 1 for s in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.5 * sum(sizes.values()) / 7
    assert S.with_slots(S.with_shards(docs.limit(0), 7)).count() == 0


def test_columns_with_the_same_names_are_kept(spark):
    docs = spark.createDataFrame([(i, str(i % 9), "mine", "f", 7) for i in range(50)], "doc_id long, text string, shard string, file string, slot int")
    got = S.with_slots(S.with_shards(docs, 3), "shard_")
    assert got.columns == [*docs.columns, "shard_", "slot_"] and got.where("shard = 'mine' and file = 'f' and slot = 7").count() == 50
