"""Benchmark phrases against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from tallyspark.llm import contamination as C

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(doc, items, window):
    found, hit, own = set(), set(), words(doc)
    for item, text in items:
        w = words(text)
        for p in [w[i : i + window] for i in range(max(1, len(w) - window + 1))] if w else []:
            for i in range(len(own) - len(p) + 1):
                if own[i : i + len(p)] == p:
                    found.add(str(item))
                    hit |= set(range(i, i + len(p)))
    return len(own), len(hit), sorted(found)


def corpus():
    draw = random.Random(3)
    vocabulary = ["the", "a", "of", "É", "Ünder", "x1", "2024"] * 3 + [f"word{i}" for i in range(30)]
    text = lambda n: draw.choice([" ", "-", ", "]).join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, text(draw.choice([0, 1, 3, 4, 6, 12]))) for i in range(25)] + [(90, None), (91, "  "), (7, "repeated id here now")]
    docs = [(i, text(draw.choice([0, 2, 40, 200])) + " " + (draw.choice(items)[1] or "").upper()) for i in range(80)]
    return [*docs, (500, None), (501, ""), (502, "the " * 3000), docs[0]], items


@pytest.mark.parametrize("pieces", [200_000, 20])
def test_hits_match_plain_search(spark, monkeypatch, pieces):
    monkeypatch.setattr(C, "PHRASES_AT_ONCE", pieces)
    docs, items = corpus()
    got = C.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == sorted((i, *plain(t, items, 4)) for i, t in docs)


def test_texts_are_searched_without_being_stored(spark, monkeypatch):
    """Rows that held the texts of a whole segment would be read back by the thousand and fill an executor."""
    kept, stored = [], C.stored
    monkeypatch.setattr(C, "stored", lambda df, name: kept.append(name) or stored(df, name))
    docs, items = corpus()
    C.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert kept == ["phrases"]


def test_words_that_stand_close_together(spark):
    docs = [(1, "red fox over blue hills"), (2, "blue and red x x fox"), (3, "red"), (4, "fox blue x x x x x x x red")]
    found = C.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([("a", "red fox blue")], "item_id string, text string"), 3, spread=5)
    assert {r.doc_id: (r["items"], r.near_items) for r in found.collect()} == {1: ([], ["a"]), 2: ([], ["a"]), 3: ([], []), 4: ([], [])}


def test_dropping_keeps_columns_and_clean_rows(spark):
    docs = spark.createDataFrame([(1, "say one two three now", 5), (1, "one two", 6), (None, None, None)], "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([(1, "One two THREE")], "item_id long, text string")
    kept = C.drop_contaminated(docs, items, 3)
    assert kept.columns == docs.columns
    assert {r.n_hit for r in kept.collect()} == {6, None}
    assert C.drop_contaminated(docs, items.limit(0), 3).count() == 3
    assert C.drop_contaminated(docs.limit(0), items, 3).count() == 0


def test_clashing_columns_are_kept(spark):
    docs = spark.createDataFrame([("one two three", 5, "x")], "text string, n_hit int, items string")
    found = C.contamination(docs, spark.createDataFrame([(1, "two three")], "item_id long, text string"), 2)
    row = found.first()
    assert (row.n_hit, row["items"]) == (5, "x") and len(set(found.columns)) == len(found.columns) == 6
    assert row[3] == 2 and row[4] == ["1"]


def test_registered_columns(spark, scratch):
    """Every column of the job against a plain search."""
    docs, _ = corpus()
    items = [("b", " ".join(f"w{i}" for i in range(14))), ("a", "Short ITEM"), ("c", None)]
    docs += [(600, "x w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 y short item"), (601, "w2 w1 w3 w4 w5 gap w6 w7 w8 w9 w0"), (602, "w1 w2")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = sorted(tuple(r) for r in C.contaminated_documents(spark, scratch).collect())
    want = []
    for doc, text in docs:
        n, hit, found = plain(text, items, 10)
        want.append((doc, n, hit, len(found), sha256(",".join(found).encode()).hexdigest(), hit > 0))
    assert [r[:6] for r in got] == sorted(want)
    assert {r[0]: r[6] for r in got if r[0] >= 600} == {600: 2, 601: 1, 602: 0}
