"""Remove passages that occur more than once, with a growing family of suffix indexes.

Every suffix of a text that is long enough is indexed by its first bytes.
Suffixes that could match are brought together by the smallest hash of any
short byte sequence within those bytes: equal passages have the same one.  A
task takes its suffixes in batches.  It sorts each batch into an array, scans
that against the arrays it already has, and adds it to them; two arrays of
similar size are merged.  Since only matches of the full length count, suffixes
are ordered by a fingerprint of that length and not letter by letter.

A short phrase that is common in different surroundings gives many suffixes the
same smallest hash.  Such suffixes are dealt out by their own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import chunks, free_name, read_table, ship_package, stored
from tallyspark.llm.words import _SYMBOLS, mix

GRAM_BYTES = 16

# Parts of text that a task remembers, to send equal ones only once (about 100 MB).
REMEMBERED_PARTS = 1 << 18

# Suffixes with one smallest hash that a task may have to index (about 40 MB).
CROWDED = 1 << 20


def _doubled(values: np.ndarray, length: int, join) -> np.ndarray:
    """Combine ``length`` neighbours from each place on, by spans of doubling length."""
    out, width, at = None, 1, 0
    while at < length:
        if length & width:
            part = values[at : len(values) if out is None else at + len(out)]
            out = part if out is None else join(out[: len(part)], part)
            at += width
        if at < length:
            values = join(values[:-width], values[width:])
            width *= 2
    return out


def fingerprints(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each place on."""
    return _doubled(_SYMBOLS[data], length, lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b))


def suffix_groups(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes that share their smallest sequence hash: the hashes, the first suffixes, and the last ones' ends."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 3
    gram = min(GRAM_BYTES, length)
    smallest = _doubled(fingerprints(np.frombuffer(text, np.uint8), gram), length - gram + 1, np.minimum)
    starts = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    ends = np.append(starts[1:], len(smallest)) + length - 1
    return smallest[starts].view(np.int64), starts, ends


class SuffixFamily:
    """Sorted arrays of distinct suffixes: fingerprint, text, place, and whether a match was reported."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def scan(self, new: np.ndarray) -> np.ndarray:
        """Report the suffixes of ``new`` that match any other, and indexed ones when first matched.

        Marks what is left of ``new``, which is sorted, as reported where it is.
        """
        same = np.concatenate((new["print"][1:] == new["print"][:-1], [False]))
        again = same | np.concatenate(([False], same[:-1]))
        found = []
        for level in self.levels:
            place = np.minimum(np.searchsorted(level["print"], new["print"]), len(level) - 1)
            hit = level["print"][place] == new["print"]
            again |= hit
            old = np.unique(place[hit])
            old = old[~level["told"][old]]
            level["told"][old] = True
            found.append(level[old])
        new["told"] = again
        return np.concatenate([new[again], *found])

    def add(self, new: np.ndarray) -> None:
        """Index the suffixes of a scanned batch that no level has, and merge levels of similar size."""
        keep = np.concatenate(([True], new["print"][1:] != new["print"][:-1]))
        for level in self.levels:
            place = np.minimum(np.searchsorted(level["print"], new["print"]), len(level) - 1)
            keep &= level["print"][place] != new["print"]
        if keep.any():
            self.levels.append(new[keep])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            self.levels.append(merged[np.argsort(merged["print"], kind="stable")])


def _may_match(batch: pa.RecordBatch, length: int, held: int | None) -> np.ndarray:
    """Rows whose suffixes could match: those that share their key, or hold its byte sequence twice.

    The last row always counts, as its key may go on in the next batch.
    """
    keys = batch.column("key").to_numpy()
    same = keys[1:] == keys[:-1]
    shared = np.concatenate((same, [True])) | np.concatenate(([keys[0] == held], same))
    parts = batch.column("part").to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    gram = min(GRAM_BYTES, length)
    grams = fingerprints(np.frombuffer(b"".join(parts), np.uint8), gram)
    row = np.repeat(np.arange(len(parts)), sizes)[: len(grams)]
    times = np.bincount(row[grams == keys.view(np.uint64)[row]], minlength=len(parts))
    return shared | (times > 1)


_SUFFIX = np.dtype([("print", np.uint64), ("key", np.int64), ("a", np.int64), ("b", np.int64), ("place", np.int64), ("told", bool)])


def _suffixes(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """All suffixes of the batch's parts, sorted by fingerprint."""
    parts = batch.column("part").to_pylist()
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(parts)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.zeros(len(row), dtype=_SUFFIX)
    out["print"] = fingerprints(np.frombuffer(b"".join(parts), np.uint8), length)[offset + (np.cumsum(sizes) - sizes)[row]]
    for name in ("key", "a", "b"):
        out[name] = batch.column(name).to_numpy()[row]
    out["place"] = batch.column("start").to_numpy()[row] + offset
    return out[np.argsort(out["print"], kind="stable")]


def _spans(found: np.ndarray, length: int) -> pa.RecordBatch:
    """The bytes that reported suffixes cover, as one span for each run of neighbours."""
    found = found[np.lexsort((found["place"], found["b"], found["a"]))]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found["a"][1:] != found["a"][:-1]) | (found["b"][1:] != found["b"][:-1]) | (found["place"][1:] > found["place"][:-1] + 1)
    starts = np.flatnonzero(first)
    last = np.append(starts[1:], len(found))[: len(starts)] - 1
    columns = [found["a"][starts], found["b"][starts], found["place"][starts], found["place"][last] + length]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["a", "b", "start", "end"])


def crowded_keys(docs: DataFrame, length: int, text: str = "text") -> np.ndarray:
    """The smallest hashes, in order, that more than ``CROWDED`` suffixes share: at most one for so many bytes of text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            groups = [suffix_groups(t or b"", length) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            keys, starts, ends = (np.concatenate(c) for c in zip(*groups))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ends - starts - length + 1)], names=["key", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.sort(stored(counts.where(F.col("n") > CROWDED).select("key"), "crowded").toArrow()["key"].to_numpy())


def _dealt_singly(parts: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Rows for single suffixes, with their fingerprint as key and no end; of equal ones the first, and all their spans."""
    for piece in chunks(iter([parts]), "part", 1 << 20):
        new = _suffixes(piece, length)
        spans = _spans(SuffixFamily().scan(new), length)
        first = new[np.concatenate(([True], new["print"][1:] != new["print"][:-1]))]
        for key, a, b, start, end in ((spans["a"], *spans.columns), (pa.array(first["print"].view(np.int64)), *(pa.array(np.ascontiguousarray(first[c])) for c in ("a", "b", "place")), pa.nulls(len(first), pa.int64()))):
            yield pa.RecordBatch.from_arrays([key, a, b, start, end, pa.nulls(len(key), pa.binary())], names=parts.schema.names)


def _text_key(text: str) -> list[Column]:
    return [F.xxhash64(F.coalesce(text, F.lit(""))).alias("a"), F.xxhash64(F.lit(1), F.coalesce(text, F.lit(""))).alias("b")]


def suffix_rows(docs: DataFrame, length: int, text: str = "text") -> DataFrame:
    """All suffixes of the table, with equal ones under one ``key``: parts of text, single suffixes, or repeated spans.

    A part of text that a task has met before is repeated as a whole, so only
    its span is passed on and not its bytes.
    """
    ship_package(docs.sparkSession)
    crowded = crowded_keys(docs, length, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in chunks(batches, "text"):
            rows = []
            for t, a, b in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                for key, start, end in zip(*(c.tolist() for c in suffix_groups(t or b"", length))):
                    part = t[start:end]
                    name = blake2b(part, digest_size=16).digest()
                    if name not in seen:
                        if len(seen) == REMEMBERED_PARTS:
                            seen.clear()
                        seen[name] = (a, b, start, end)
                        rows.append((key, a, b, start, None, part))
                        continue
                    if seen[name]:  # the first of these parts is repeated too
                        first_a, first_b, first_start, first_end = seen[name]
                        rows.append((first_a, first_a, first_b, first_start, first_end, None))
                        seen[name] = None
                    rows.append((a, a, b, start, end, None))
            if rows:
                columns = zip(*rows)
                out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 5 + [pa.binary()])], names=["key", "a", "b", "start", "end", "part"])
                single = pc.and_(pc.is_in(out["key"], pa.array(crowded)), out["part"].is_valid())
                yield out.filter(pc.invert(single))
                yield from _dealt_singly(out.filter(single), length)

    return docs.select(F.col(text).alias("text"), *_text_key(text)).mapInArrow(cut, "key long, a long, b long, start long, end long, part binary")


def repeated_spans(docs: DataFrame, length: int, text: str = "text") -> DataFrame:
    """Byte spans covered by a string of ``length`` bytes that starts at two places or more of the table.

    Texts are named by two hashes, ``a`` and ``b``; spans may overlap.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, held, single = SuffixFamily(), None, np.zeros(0, _SUFFIX)
        for batch in chunks(batches, "part", 1 << 20):
            known = batch.column("part").is_null()
            yield batch.filter(pc.and_(known, batch.column("end").is_valid())).select(["a", "b", "start", "end"])
            alone = batch.filter(pc.and_(known, batch.column("end").is_null()))
            if alone.num_rows:  # equal ones are neighbours, so the last one is enough to go on
                new = np.zeros(alone.num_rows, _SUFFIX)
                for name, column in (("key", "key"), ("a", "a"), ("b", "b"), ("place", "start")):
                    new[name] = alone.column(column).to_numpy()
                new = np.concatenate([single, new])
                same = new["key"][1:] == new["key"][:-1]
                yield _spans(new[np.append(same, False) | np.append(False, same)], length)
                single = new[-1:]
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            batch = batch.filter(pa.array(_may_match(batch, length, held)))
            keys = batch.column("key")
            new = _suffixes(batch, length)
            if keys[0].as_py() != held:
                family = SuffixFamily()
            yield _spans(family.scan(new), length)
            if keys[-1].as_py() != held:  # rows come sorted by key, so only the last key can go on
                family, held = SuffixFamily(), keys[-1].as_py()
            family.add(new[new["key"] == held])

    return suffix_rows(docs, length, text).repartition("key").sortWithinPartitions("key").mapInArrow(match, "a long, b long, start long, end long")


def without_repeats(docs: DataFrame, length: int, text: str = "text", name: str = "kept") -> DataFrame:
    """Add to every row what is left of its text when repeated passages go.

    The new column has ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs
    removed) and ``bytes`` (what is left; a cut may part a character).  All
    occurrences go, the first included.  Null texts count as empty.
    Underscores follow the column's name if it is taken.
    """
    name = free_name(docs, name)
    spans = stored(repeated_spans(docs, length, text).distinct(), "repeats").groupBy("a", "b").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    others = F.struct(F.lit(True).alias(free_name(docs, "row")), *(c for c in docs.columns if c != text))
    rows = docs.select(others.alias("others"), F.col(text).alias("text"), *_text_key(text)).join(spans, ["a", "b"], "left").drop("a", "b")
    fields = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, bytes binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            left = []
            for t, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
                t, parts, at, runs = t or b"", [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in found or []):
                    runs += start > at or not (at or runs)
                    parts.append(t[at:start])
                    at = max(at, end)
                kept = b"".join([*parts, t[at:]])
                left.append({"n_bytes": len(t), "n_removed": len(t) - len(kept), "n_spans": runs, "bytes": kept})
            kept = pa.array(left, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("bytes", pa.binary())]))
            yield pa.RecordBatch.from_arrays([batch.column("others"), batch.column("text"), kept], names=["others", "text", "left"])

    schema = T.StructType([rows.schema["others"], rows.schema["text"], T.StructField("left", fields)])
    columns = [F.col("text").alias(c) if c == text else F.col("others")[c].alias(c) for c in docs.columns]
    return rows.mapInArrow(remove, schema).select(*columns, F.col("left").alias(name))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once."""
    found = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), 200)
    return found.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.bytes", 256).alias("kept_sha256"))
