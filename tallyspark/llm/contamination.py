"""Benchmark passages inside training documents, found with a positional index.

The documents are split into segments of a few megabytes.  A segment's index
holds, for each of its words, the sorted list of positions where the word
stands.  A phrase is looked up in a segment from its rarest word: the positions
of that word, moved by its place in the phrase, are intersected with the lists
of the other words.  Segments never need to meet, so frequent words cost no
shuffle, and a task holds the index of one segment at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import chunks, free_name, read_table, ship_package, stored
from tallyspark.llm.words import ALPHANUMERIC, Texts

# Phrases that are sent to the executors in one piece, and candidate places
# that are checked at once.
PHRASES_AT_ONCE = 200_000
PLACES_AT_ONCE = 1 << 20
# Words between a passage's rarest word and its others, for a reworded passage of 10 words.
NEAR = 15

# What a search adds to each document.
FOUND = ["n_words", "n_hit", "items", "near_items"]

# What is found for some phrases; ``places`` are the numbers of the words inside an exact occurrence.
_HITS = {"n_words": "long", "places": "array<long>", "items": "array<string>", "near_items": "array<string>"}


class Segment:
    """The posting lists of some texts; one unused position separates two texts.

    Words are runs of digits, letters and all non-ASCII characters, with A-Z
    in lower case.  Null texts have no words.
    """

    def __init__(self, text: pa.Array):
        texts = Texts(text, lower=True)
        starts, ends = texts.runs(ALPHANUMERIC)
        owner = texts.owner(starts)
        hashes = texts.hashes(starts, ends)
        order = np.argsort(hashes, kind="stable")
        self.terms, first = np.unique(hashes[order], return_index=True)
        self.first = np.append(first, len(starts))
        self.places = (np.arange(len(starts)) + owner)[order]
        self.n_words = np.bincount(owner, minlength=len(texts))
        self.doc_starts = np.cumsum(self.n_words + 1) - (self.n_words + 1)
        self.doc_ends = self.doc_starts + self.n_words - 1
        self.keys = np.repeat(np.arange(len(self.terms)), np.diff(self.first)) << 32 | self.places

    def documents(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that holds each place."""
        return np.searchsorted(self.doc_starts, places, side="right") - 1

    def find(self, words: np.ndarray, spread: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases (rows of word hashes, all of one length) stand.

        Returns phrase numbers, places, and whether the match is exact.  With
        ``spread``, the place is that of the phrase's rarest word, and every
        other word stands at most ``spread`` words from it.
        """
        none = np.zeros(0, np.int64)
        if not len(self.terms):
            return none, none, none.astype(bool)
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        phrase = np.flatnonzero((self.terms[term] == words).all(axis=1))
        term = term[phrase]
        sizes = self.first[term + 1] - self.first[term]
        rank = np.argsort(sizes, axis=1, kind="stable")
        counts = np.cumsum(np.take_along_axis(sizes, rank[:, :1], 1)[:, 0]) if len(phrase) else none
        found = [(none, none, none.astype(bool))]
        at = 0
        while at < len(phrase):
            done = counts[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(counts, done + PLACES_AT_ONCE, side="right")))
            n = np.diff(counts[at:to], prepend=done)
            row = np.repeat(np.arange(at, to), n)
            rarest = rank[row, 0]
            first = self.first[term[row, rarest]]
            anchor = self.places[first + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)]
            exact = np.ones(len(row), dtype=bool)
            for k in range(1, words.shape[1]):
                other = rank[row, k]
                wanted = term[row, other] << 32 | np.maximum(anchor - rarest + other, 0)
                here = self.keys[np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)] == wanted
                exact &= here & (anchor - rarest + other >= 0)
                if spread:
                    doc = self.documents(anchor)
                    low = term[row, other] << 32 | np.maximum(anchor - spread, self.doc_starts[doc])
                    high = term[row, other] << 32 | np.minimum(anchor + spread, self.doc_ends[doc])
                    near = self.keys[np.minimum(np.searchsorted(self.keys, low), len(self.keys) - 1)]
                    keep = (near >= low) & (near <= high) | exact
                else:
                    keep = exact
                row, rarest, anchor, exact = row[keep], rarest[keep], anchor[keep], exact[keep]
            found.append((phrase[row], np.where(exact, anchor - rarest, anchor), exact))
            at = to
        return tuple(np.concatenate(x) for x in zip(*found))


def phrases(items: DataFrame, window: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct phrases of ``window`` words of each item, as word hashes; shorter items are one phrase."""
    ship_package(items.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = Texts(batch.column("text"), lower=True)
            starts, ends = texts.runs(ALPHANUMERIC)
            hashes = texts.hashes(starts, ends).view(np.int64)
            bounds = np.searchsorted(texts.owner(starts), np.arange(len(texts) + 1))
            names = batch.column("item").to_pylist()
            for name, a, b in zip(names, bounds, bounds[1:]):
                tops = range(a, max(a + 1, b - window + 1)) if b > a else range(0)
                rows = [hashes[i : min(i + window, b)].tolist() for i in tops]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), pa.array(rows, pa.list_(pa.int64()))], names=["item", "words"])

    named = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    return named.mapInArrow(cut, "item string, words array<long>").groupBy("words").agg(F.collect_set("item").alias("items"))


def _hits(segment: Segment, sent: list[tuple[np.ndarray, list]], spread: int) -> pa.StructArray:
    """What is found in each text of a segment, see ``_HITS``."""
    items: list[set] = [set() for _ in segment.n_words]
    near: list[set] = [set() for _ in segment.n_words]
    change = np.zeros(int(segment.n_words.sum()) + len(segment.n_words) + 1, dtype=np.int64)
    for words, owners in sent:
        number, place, exact = segment.find(words, spread)
        np.add.at(change, place[exact], 1)
        np.add.at(change, place[exact] + words.shape[1], -1)
        for p, d, e in zip(number.tolist(), segment.documents(place).tolist(), exact.tolist()):
            (items if e else near)[d].update(owners[p])
    covered = np.flatnonzero(np.cumsum(change) > 0)
    doc = segment.documents(covered)
    offsets = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=len(items))))).astype(np.int32)
    return pa.StructArray.from_arrays([
        pa.array(segment.n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(covered - segment.doc_starts[doc], pa.int64())),
        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        pa.array([sorted(x | y) if spread else None for x, y in zip(items, near)], pa.list_(pa.string())),
    ], names=list(_HITS))


def _searched(docs: DataFrame, phrases_sent: DataFrame, spread: int, text: str, name: str) -> tuple[DataFrame, Broadcast]:
    """``docs`` with what is found for some phrases as column ``name``, and the broadcast that they were sent in."""
    rows = phrases_sent.collect()
    sent = docs.sparkSession.sparkContext.broadcast([
        (np.array([r.words for r in rows if len(r.words) == n], dtype=np.int64).view(np.uint64), [r["items"] for r in rows if len(r.words) == n])
        for n in sorted({len(r.words) for r in rows})])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            hits = _hits(Segment(batch.column(text)), sent.value, spread)
            yield pa.RecordBatch.from_arrays([*batch.columns, hits], names=[*batch.schema.names, name])

    hits = T.StructType.fromDDL(", ".join(f"{c} {kind}" for c, kind in _HITS.items()))
    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, T.StructField(name, hits)])), sent


def find_phrases(docs: DataFrame, wanted: DataFrame, spread: int = 0, text: str = "text") -> DataFrame:
    """Index ``docs`` segment by segment and look all phrases up in each.

    Returns ``docs`` with ``n_words``, ``n_hit`` (words inside an exact
    occurrence), ``items`` (sorted ids of the items whose phrases occur) and
    ``near_items`` (items of which a phrase has all its words within ``spread``
    words of its rarest one, in any order; includes ``items``; null without
    ``spread``).

    The phrases go to the executors in pieces of bounded size, and every segment
    is checked against every piece.  With several pieces, each piece's hits are
    stored before the next is sent, so that executors hold one at a time.

    A new column whose name ``docs`` already has gets a free one, see ``free_name``.
    """
    ship_package(docs.sparkSession)
    wanted = stored(wanted, "phrases")
    pieces = max(1, -(-wanted.count() // PHRASES_AT_ONCE))
    name, key = free_name(docs, "found"), free_name(docs, "text_digest")
    if pieces > 1:
        docs = stored(docs, "searched")
    earlier = []
    for piece in range(1, pieces):
        part = wanted.where(F.pmod(F.xxhash64("words"), F.lit(pieces)) == piece)
        found, sent = _searched(docs.select(F.col(text).alias("text")), part, spread, "text", "found")
        some = found.where((F.size("found.items") > 0) | (F.size("found.near_items") > 0))
        earlier.append(stored(some.select(F.sha2("text", 256).alias(key), "found.*").dropDuplicates([key]), "phrase-hits"))
        sent.destroy()
    found, _ = _searched(docs, wanted.where(F.pmod(F.xxhash64("words"), F.lit(pieces)) == 0), spread, text, name)
    hits = {c: F.col(name)[c] for c in _HITS}
    if earlier:  # Equal texts have equal hits, so one of them stood for all.
        lists = ["places", "items", "near_items"]
        merged = reduce(DataFrame.unionByName, earlier).groupBy(key).agg(F.struct(*(F.flatten(F.collect_list(c)).alias(c) for c in lists)).alias("_more"))
        found = found.withColumn(key, F.sha2(F.col(text), 256)).join(merged, key, "left")
        hits |= {c: F.array_sort(F.array_union(hits[c], F.coalesce(F.col("_more")[c], F.array()))) for c in lists}
    values = [hits["n_words"], F.size(hits["places"]).cast("long"), hits["items"], hits["near_items"]]
    return found.select(*docs.columns, *(value.alias(free_name(docs, c)) for value, c in zip(values, FOUND)))


def contamination(docs: DataFrame, items: DataFrame, window: int, spread: int = 0, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Find every item's phrases of ``window`` words in ``docs``; see ``find_phrases`` for the result, which leaves ``text`` out.

    Rows of ``docs`` are judged one by one, so repeated rows give repeated
    results.  Null and wordless texts have no words and no hits.
    """
    return find_phrases(docs, phrases(items, window, item_id, text), spread, text).drop(text)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in whose text no phrase of an item occurs."""
    found = find_phrases(docs, phrases(items, window), text=text)
    return found.where(F.col(free_name(docs, "n_hit")) == 0).select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a 10-word passage of a benchmark item, and the items found.

    ``n_near_items`` also counts items of which all words of a passage stand
    close together in another order or with words between them.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"), window=10, spread=NEAR)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
