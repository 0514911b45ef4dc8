"""Near-duplicate documents by SimHash fingerprints and covering anchors.

Two documents are linked when their 64-bit fingerprints differ in few bits.
To find the links without comparing all fingerprints, the bits are cut into
three blocks.  The 23-bit blocks use the words of the binary Golay code as
anchors: every block value lies within 3 bits of exactly one of them.  A
fingerprint is at home at that anchor and also visits every anchor within 3
bits plus the block's share of the allowed difference.  Two fingerprints that
are close in the block therefore meet at the home anchor of either.  The
last 18 bits are their own anchors.  The other bits of a fingerprint refine
each anchor: cut into one part more than bits may differ, one part is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tallyspark.llm.common import chunks, read_table, ship_package, stored
from tallyspark.llm.components import connected_components
from tallyspark.llm.words import ASCII_LOWER, mix

GOLAY_GENERATOR, GOLAY_CHECKS = 0xAE3, 11
BLOCKS = ((0, 23, 3), (23, 23, 3), (46, 18, 0))  # first bit, bits, covering radius
MOST_BITS = 6
# An anchor with more members than both PIECE and this share of all
# fingerprints is compared in pieces.  A fingerprint has some 60 anchors, so
# the share bounds the list of such anchors at some 60,000.
PIECE, PIECE_SHARE = 4096, 1000
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a UTF-8 text: each bit is 1 if it is set in over half the hashes of its word shingles."""
    words = (text or b"").translate(ASCII_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = words[at : at + (1 << 16) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) > shingle else [words]
        hashes = np.array([xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` to every row, as a signed 64-bit number. Null and wordless texts get 0."""
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    ship_package(docs.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            prints = [fingerprint(t, shingle) for t in batch.column(text).cast(pa.binary()).to_pylist()]
            column = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the generator of the Golay code; 0 for its words."""
    values = values.copy()
    for bit in range(22, GOLAY_CHECKS - 1, -1):
        values ^= ((values >> bit) & 1) * (GOLAY_GENERATOR << (bit - GOLAY_CHECKS))
    return values


def _flips(bits: int, most: int) -> np.ndarray:
    """All ``bits``-bit numbers with at most ``most`` ones, fewest ones first."""
    return np.array([sum(1 << i for i in chosen) for ones in range(most + 1) for chosen in combinations(range(bits), ones)], dtype=np.int64)


@cache
def _golay_steps(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Flips of at most ``most`` bits that lead to an anchor, sorted by syndrome, and where each syndrome starts."""
    flips = _flips(23, most)
    syndromes = _syndromes(flips)
    order = np.argsort(syndromes, kind="stable")
    return flips[order], np.searchsorted(syndromes[order], np.arange((1 << GOLAY_CHECKS) + 1))


def anchor_rows(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each fingerprint's anchors: the fingerprint's number, a 64-bit anchor key, and whether it is at home there."""
    values = prints.view(np.uint64)
    rows, keys, homes = [], [], []
    share, extra = divmod(most_bits + 1, len(BLOCKS))
    for number, (first, bits, radius) in enumerate(BLOCKS):
        allowed = share + (number < extra) - 1
        if allowed < 0:
            continue
        block = ((values >> np.uint64(first)) & np.uint64((1 << bits) - 1)).astype(np.int64)
        if radius:
            flips, starts = _golay_steps(radius + allowed)
            syndromes = _syndromes(block)
            counts = starts[syndromes + 1] - starts[syndromes]
            row = np.repeat(np.arange(len(block)), counts)
            step = flips[np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[syndromes], counts)]
        else:
            flips = _flips(bits, allowed)
            row, step = np.repeat(np.arange(len(block)), len(flips)), np.tile(flips, len(block))
        anchor, home = block[row] ^ step, np.bitwise_count(step) <= radius
        # The bits outside the block, moved together and cut into parts.
        low = values & np.uint64((1 << first) - 1)
        rest = low | ((values >> np.uint64(first + bits)) << np.uint64(first) if first + bits < 64 else np.uint64(0))
        cuts = np.linspace(0, 64 - bits, most_bits + 2).astype(int)
        for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
            piece = ((rest >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1))[row]
            label = np.uint64(number * 16 + part) << np.uint64(56)
            rows.append(row)
            keys.append(mix(label | (anchor.astype(np.uint64) << np.uint64(32)) | piece).view(np.int64))
            homes.append(home)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the numbers that pairs connect their smallest common label."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(nearer := labels[labels], labels):
            labels = nearer
    return labels


def linked_members(keys: np.ndarray, prints: np.ndarray, home: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of each anchor with those at home there (rows sorted by key).

    Returns links that connect what close pairs connect: at most one for each row.
    """
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    hosts = np.flatnonzero(home)
    group = np.searchsorted(starts, hosts, side="right") - 1
    hosts, group = hosts[sizes[group] > 1], group[sizes[group] > 1]
    pairs = np.cumsum(sizes[group])
    labels = np.arange(len(keys))
    at = 0
    while at < len(hosts):
        done = pairs[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, side="right")))
        n = sizes[group[at:to]]
        left = np.repeat(hosts[at:to], n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[at:to]], n)
        close = (np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= most_bits) & (left != right)
        labels = _merge(labels, left[close], right[close])
        at = to
    members = np.flatnonzero((labels != np.arange(len(keys))) & (prints[labels] != prints))
    return prints[members], prints[labels[members]]


def fingerprint_links(points: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fp``, distinct) differing in at most ``most_bits`` bits.

    Anchors with very many members are cut into a grid of pieces, each compared
    on its own, so that no task gets them whole.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"fingerprints can be compared at 0 to {MOST_BITS} bits")

    def keys_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                _, keys, _ = anchor_rows(batch.column(0).slice(at, 4096).to_numpy(), most_bits)
                found, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["key", "n"])

    members = points.select("fp").mapInArrow(keys_only, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    piece = max(PIECE, points.count() // PIECE_SHARE)
    crowded = {r.key: -(-r.n // piece) for r in members.where(F.col("n") > piece).collect()}
    crowded_keys = np.array(sorted(crowded), dtype=np.int64)
    crowded_cuts = np.array([crowded[k] for k in sorted(crowded)], dtype=np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                prints = batch.column(0).slice(at, 4096).to_numpy()
                row, key, home = anchor_rows(prints, most_bits)
                fp = prints[row]
                if len(crowded_keys):
                    place = np.minimum(np.searchsorted(crowded_keys, key), len(crowded_keys) - 1)
                    cuts = np.where(crowded_keys[place] == key, crowded_cuts[place], 1)
                    parts = [(key[cuts == 1], fp[cuts == 1], home[cuts == 1])]
                    for i in np.flatnonzero(cuts > 1):
                        n = int(cuts[i])
                        own = int(mix(fp[i : i + 1].view(np.uint64))[0] % np.uint64(n))
                        hosted = [own * n + j for j in range(n)] if home[i] else []
                        cells = np.array([*hosted, *(j * n + own for j in range(n))], dtype=np.uint64)
                        names = mix(mix(cells + np.uint64(1)) ^ key[i : i + 1].view(np.uint64)).view(np.int64)
                        parts.append((names, np.repeat(fp[i], len(cells)), np.arange(len(cells)) < len(hosted)))
                    key, fp, home = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fp), pa.array(home)], names=["key", "fp", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            if len(keys) == 0:
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
            if cut or (held and held[0].column(0)[0].as_py() != keys[-1]):
                yield from links([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
        yield from links(held)

    def links(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts:
            table = pa.Table.from_batches(parts)
            a, b = linked_members(*(table.column(i).to_numpy() for i in range(3)), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    anchored = points.select("fp").mapInArrow(spread, "key long, fp long, home boolean")
    return anchored.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, most_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and name its group of near duplicates.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_hash``, ``fp``
    (the signed fingerprint), ``component_id`` (the smallest id among all documents that
    links lead to, itself included) and ``component_fp`` (the fingerprint of
    that document; the smallest if several rows share the id).  Links join
    fingerprints that differ in at most ``most_bits`` bits.  Null, empty and
    blank texts have fingerprint 0 and are linked like others.  Null ids count
    only if a group has no other.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    prints = stored(with_fingerprints(named, shingle, name="fp").drop("text"), "fingerprints")
    points = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(points, most_bits)).withColumnRenamed("node", "fp")
    rooted = points.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    # Nulls last: an absent id is larger than any other.
    lead = F.min(F.struct(F.col("first").isNull().alias("none"), "first", F.col("fp").alias("lead")))
    groups = rooted.groupBy("root").agg(lead.alias("lead"))
    named = rooted.join(groups, "root").select("fp", F.col("lead.first").alias("component_id"), F.col("lead.lead").alias("component_fp"))
    return prints.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id", "component_fp")


def keep_one_of_each_group(docs: DataFrame, shingle: int, most_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text count as one document.  All columns of
    ``docs`` are returned.
    """
    found = near_duplicates(docs, shingle, most_bits, doc_id, text).where("doc_id <=> component_id AND fp = component_fp")
    leads = found.groupBy("component_fp").agg(F.min("text_hash").alias("text_hash"), F.first("component_id").alias("id")).select("text_hash", "id")
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64(text).alias("text_hash"), F.col(doc_id).alias("doc_id"))
    kept = rows.join(leads, "text_hash").where("doc_id <=> id").dropDuplicates(["text_hash", "doc_id"])
    return kept.select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, most_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
