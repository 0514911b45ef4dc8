"""The stages from raw documents to shards, on the smallest table."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tallyspark.llm.common import read_table, stored
from tallyspark.llm.contamination import contamination
from tallyspark.llm.simhash import near_duplicates


@pytest.fixture(scope="module")
def steps(spark, sf0001):
    docs, found = read_table(spark, sf0001, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf0001), "step")
        found.append(docs)
    return found


def test_each_stage_does_its_work(spark, sf0001, steps):
    raw = read_table(spark, sf0001, "documents")
    good, distinct, clean, mixed, sharded = steps
    assert all(s.columns == raw.columns for s in steps[:-1]) and sharded.columns == [*raw.columns, "shard"]
    assert 0.5 * raw.count() < good.count() < raw.count()
    groups = {r.component_id for r in near_duplicates(good, 4, 4).collect()}
    assert {r.doc_id for r in distinct.collect()} == groups and distinct.count() == len(groups)
    hits = contamination(distinct.select("doc_id", "text"), read_table(spark, sf0001, "benchmark"), 10)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in hits.where("n_hit = 0").collect()}
    assert mixed.exceptAll(sharded.drop("shard")).count() == 0 and sharded.count() == mixed.count()
    assert mixed.join(clean, raw.columns, "left_anti").count() == 0
