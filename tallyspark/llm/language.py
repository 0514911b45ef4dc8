"""Language-model scores of texts by context-tree weighting.

A text is written as its words with a space after each and an end mark, and
every byte of it as eight binary decisions.  The bytes before it, up to
``DEPTH`` of them, lead down a tree of contexts.  Each context has its own
Krichevsky-Trofimov estimate of a decision, and the estimates of all depths
are mixed by how well they and the contexts below them explain the training
texts.  Contexts that training never met add nothing: the next shorter decides.

The tree grows with the corpus, so no task holds all of it:

1. Texts are packed in blocks.  Each block lists its grams (a byte with the
   ``DEPTH`` bytes before it) and words, with their counts in training texts.
2. The lists are cut in pieces of the key range, and each piece's are merged.
   A piece of grams holds all contexts with the same last two bytes.  Only the
   contexts of at most one byte, 65,000 decisions whatever the corpus, are
   worked out at one place.
3. Every piece answers the blocks' lists, and each block scores its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import chunks, free_name, read_table, ship_package, stored
from tallyspark.llm.words import ASCII_LOWER, NOT_SPACE, Texts

DEPTH = 5
END = b"\n"
#: Text bytes that are worked on together; each takes some 50 bytes of memory.
CHUNK_BYTES = 1 << 20
#: Text bytes of a block, and blocks that one task answers for a piece.
BLOCK_BYTES, LANE = 24 << 20, 1024
#: Most tasks that the scoring of blocks is spread over.
MOST_TASKS = 20_000
#: Keys that are worked on together; a piece with more is handled alone.
KEYS_AT_ONCE = 1 << 18
WORD = np.uint64(1 << 63)
TEXTS = -1  # the piece of rows that hold the texts of a block

ROWS = "block long, piece int, size long, keys binary, numbers binary"
_CODEC = pa.Codec("zstd")


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their bytes of equal weight side by side."""
    return _CODEC.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T), asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(_CODEC.decompress(data, size * 8, asbytes=True), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(data, size, np.uint64), dtype=np.uint64)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Scored:
    """The grams and words of a column of texts, as keys in text order."""

    def __init__(self, column: pa.Array):
        texts = column.cast(pa.binary()).to_pylist()
        parts = [END * DEPTH + b" ".join([*(t or b"").translate(ASCII_LOWER).split(), END]) for t in texts]
        self.sizes = np.fromiter((len(p) - DEPTH for p in parts), dtype=np.int64, count=len(parts))
        data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint64)
        grams = np.zeros(len(data), dtype=np.uint64)
        for back in range(DEPTH + 1):  # the nearest byte before comes first, the byte itself last
            place = 8 * (DEPTH - back + 1) if back else 0
            grams[DEPTH:] |= data[DEPTH - back : len(data) - back] << np.uint64(place)
        inside = np.ones(len(data), dtype=bool)
        starts = np.cumsum(self.sizes + DEPTH) - self.sizes - DEPTH
        inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
        self.grams = grams[inside]
        words = Texts(column, lower=True)
        first, last = words.runs(NOT_SPACE)
        self.words = words.hashes(first, last) | WORD
        self.n_words = np.bincount(words.owner(first), minlength=len(texts))

    def per_text(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sums of one value for each gram or word over the texts."""
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=values, minlength=len(sizes))


def look_up(known: np.ndarray, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The value of every key. Sorted first, the keys are found in one pass through memory."""
    order = np.argsort(keys)
    out = np.empty(len(keys), dtype=values.dtype)
    out[order] = values[np.searchsorted(known, keys[order])]
    return out


def counted(texts: Scored, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some texts, with their counts in those that train."""
    keys = np.concatenate((texts.grams, texts.words))
    learnt = np.concatenate((np.repeat(trains, texts.sizes), np.repeat(trains, texts.n_words)))
    found, counts = np.unique(keys, return_counts=True)
    others, extra = np.unique(keys[~learnt], return_counts=True)
    counts[np.searchsorted(found, others)] -= extra
    return found, counts


def pieces_of(keys: np.ndarray) -> np.ndarray:
    """The piece of each key: the last two context bytes of a gram, or one of 256 for words."""
    return np.where(keys < WORD, keys >> np.uint64(8 * (DEPTH - 1)), (keys >> np.uint64(55)) + np.uint64((1 << 16) - 256)).astype(np.int32)


def cut(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    pieces = pieces_of(keys)
    edges = [0, *(np.flatnonzero(pieces[1:] != pieces[:-1]) + 1), len(keys)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield int(pieces[start]), slice(start, stop)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["block", "piece", "size", "keys", "numbers"])


def as_blocks(docs: DataFrame, text: str, trains: str) -> DataFrame:
    """Texts and their lists of keys, in blocks of some ``BLOCK_BYTES``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, lists = uuid4().int >> 65, 0, []
        for batch in chunks(batches, text, CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield batch_of([(block, TEXTS, 0, sink.getvalue().to_pybytes(), None)])
            scored = Scored(batch.column(text))
            lists.append(counted(scored, batch.column(trains).fill_null(False).to_numpy(zero_copy_only=False)))
            size += int(scored.sizes.sum())
            if size >= BLOCK_BYTES:
                yield from listed(block, lists)
                block, size, lists = uuid4().int >> 65, 0, []
        yield from listed(block, lists)

    def listed(block: int, lists: list) -> Iterator[pa.RecordBatch]:
        if lists:
            keys, counts = merged(*map(np.concatenate, zip(*lists)))
            yield batch_of([(block, piece, at.stop - at.start, pack_keys(keys[at]), pack(counts[at])) for piece, at in cut(keys)])

    return docs.mapInArrow(write, ROWS)


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Block, piece, keys and numbers of every list."""
    for batch in batches:
        for block, piece, size, keys, numbers in zip(*(batch.column(c).to_pylist() for c in ("block", "piece", "size", "keys", "numbers"))):
            yield block, piece, unpack_keys(keys, size), unpack(numbers, size, np.int64)


def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One list for each piece; the lists of a piece follow each other."""
    now, waiting, held = None, [], 0

    def row() -> list[tuple]:
        keys, counts = merged(*map(np.concatenate, zip(*waiting)))
        return [(-1, now, len(keys), pack_keys(keys), pack(counts))]

    for _, piece, keys, counts in runs_of(batches):
        if waiting and piece != now:
            yield batch_of(row())
            waiting, held = [], 0
        now, held = piece, held + len(keys)
        waiting.append((keys, counts))
        if held > 2 * KEYS_AT_ONCE and len(waiting) > 1:
            waiting = [merged(*map(np.concatenate, zip(*waiting)))]
            held = 0
    if waiting:
        yield batch_of(row())


# --- The context tree ------------------------------------------------------------

_LOGS = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, 1 << 16)))))  # of n!
_HALVES = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, 1 << 16) - 0.5))))  # of 1/2 * 3/2 * ... * (n - 1/2)


def _log_product(n: np.ndarray, table: np.ndarray, first: float) -> np.ndarray:
    """The log of first * (first + 1) * ... over ``n`` factors: from a table, or by Stirling's series."""
    out = table[np.minimum(n, len(table) - 1)]
    large = n >= len(table)
    if large.any():
        x = n[large] + first
        out[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - math.lgamma(first)
    return out


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov estimate of a sequence with these counts."""
    return _log_product(zeros, _HALVES, 0.5) + _log_product(ones, _HALVES, 0.5) - _log_product(zeros + ones, _LOGS, 1.0)


def mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How well a context and those below it explain their decisions together (a log), and its own share in that."""
    together = np.logaddexp(own, below) - math.log(2)
    return together, np.exp(own - math.log(2) - together)


class Tree:
    """The contexts of 2 to ``DEPTH`` bytes of whole pieces of grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = [(keys, counts)]  # distinct contexts with a byte, longest first
        self.up = []  # where each entry of a level is in the next
        for _ in range(DEPTH - 2):
            keys, up = np.unique(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
            counts = np.bincount(up, weights=counts, minlength=len(keys)).astype(np.int64)
            self.levels.append((keys, counts))
            self.up.append(up)

    def decisions(self, bit: int) -> list[tuple]:
        """For each level: every entry's decision, and the decisions' zeros, ones, joint explanation and own share."""
        out, firsts, below = [], None, None
        for level, (keys, counts) in enumerate(self.levels):
            known = keys >> np.uint64(8 - bit)
            new = np.concatenate(([True], known[1:] != known[:-1]))
            first, place = np.flatnonzero(new), np.cumsum(new) - 1
            ones = np.add.reduceat(counts * (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64), first)
            zeros = np.add.reduceat(counts, first) - ones
            explained, share = estimate(zeros, ones), np.ones(len(first))
            if level:
                parent = place[self.up[level - 1][firsts]]
                explained, share = mixed(explained, np.bincount(parent, weights=below, minlength=len(first)))
            out.append((place, zeros, ones, explained, share))
            firsts, below = first, explained
        return out

    def summary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Zeros, ones and explanations of all decisions by last context byte and node."""
        parts = []
        keys = self.levels[-1][0]
        for bit in range(8):
            place, zeros, ones, explained, _ = self.decisions(bit)[-1]
            first = np.searchsorted(place, np.arange(len(zeros)))
            parts.append(((keys[first] >> np.uint64(16)).astype(np.int64) << 8 | _node(keys[first], bit), zeros, ones, explained))
        cells, *values = map(np.concatenate, zip(*parts))
        found, at = np.unique(cells, return_inverse=True)
        return found >> 8, found & 255, *(np.bincount(at, weights=v, minlength=len(found)) for v in values)

    def logs(self, start: Shallow) -> np.ndarray:
        """The log10 of the chance of each key's byte in its context."""
        total = np.zeros(len(self.levels[0][0]))
        for bit in range(8):
            decisions = self.decisions(bit)
            keys = self.levels[-1][0]
            last, node, one = (keys >> np.uint64(16)).astype(np.int64), _node(keys, bit), (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
            sure, left, chance = start.sure[one, last, node], start.left[last, node], start.chance[one, last, node]
            for level in range(len(self.levels) - 1, -1, -1):
                place, zeros, ones, _, share = decisions[level]
                one = (self.levels[level][0] >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
                sure, left, chance = _deeper(sure, left, chance, zeros[place], ones[place], share[place], one)
                if level:
                    up = self.up[level - 1]
                    sure, left, chance = sure[up], left[up], chance[up]
            total += np.log10(chance)
        return total


def _node(keys: np.ndarray, bit: int) -> np.ndarray:
    """The decisions before ``bit`` of the keys' bytes, as a number from 1 to 255."""
    return (1 << bit) | (keys & np.uint64(255)).astype(np.int64) >> (8 - bit)


def _deeper(sure, left, chance, zeros, ones, share, one):
    """Follow a decision to the next longer context.

    ``sure`` is what shorter contexts give to the chance, ``left`` the weight
    of longer ones, and ``chance`` the outcome if no longer context is known.
    """
    own = (np.where(one, ones, zeros) + 0.5) / (zeros + ones + 1)
    chance = np.where(zeros + ones > 0, sure + left * own, chance)
    return sure + left * share * own, left * (1 - share), chance


class Shallow:
    """The contexts of no byte and of one, and the size of the training texts."""

    def __init__(self, cells: list[tuple]):
        zeros, ones, below = np.zeros((3, 256, 256))
        self.words = self.known_words = 0
        for last, node, z, o, b in cells:
            if last == 256:  # words: how many, and how many different ones
                self.words, self.known_words = int(o), int(z)
            else:
                zeros[last, node], ones[last, node], below[last, node] = z, o, b
        zeros, ones = zeros.astype(np.int64), ones.astype(np.int64)
        self.texts = int(zeros[:, 128 + ord(END) // 2].sum())  # the end mark is even, so it is a zero at its last decision
        explained, share = mixed(estimate(zeros, ones), below)
        _, top = mixed(estimate(zeros.sum(axis=0), ones.sum(axis=0)), explained.sum(axis=0))
        sides = []
        for one in (False, True):
            start = _deeper(np.zeros(256), np.ones(256), np.full(256, 0.5), zeros.sum(axis=0), ones.sum(axis=0), top, one)
            sides.append(_deeper(*start, zeros, ones, share, one))
        self.sure, self.chance = (np.stack([side[i] for side in sides]) for i in (0, 2))
        self.left = sides[0][1]

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def different(self) -> int:
        return self.known_words + (self.texts > 0)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merged lists, joined up to ``KEYS_AT_ONCE``. Pieces are whole and in order within each."""
    waiting, held = [], 0
    for _, piece, keys, counts in runs_of(batches):
        waiting.append((piece, keys, counts))
        held += len(keys)
        if held >= KEYS_AT_ONCE:
            yield tuple(map(np.concatenate, list(zip(*sorted(waiting, key=lambda w: w[0])))[1:]))
            waiting, held = [], 0
    if waiting:
        yield tuple(map(np.concatenate, list(zip(*sorted(waiting, key=lambda w: w[0])))[1:]))


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["last", "node", "zeros", "ones", "below"]
    for keys, counts in _together(batches):
        grams = int(np.searchsorted(keys, WORD))
        if grams:
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.float64)) for c in Tree(keys[:grams], counts[:grams]).summary()], names=names)
        words = counts[grams:]
        yield pa.RecordBatch.from_arrays([pa.array([float(v)]) for v in (256, 0, (words > 0).sum(), words.sum(), 0)], names=names)


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up every block's keys in the piece's values, which come first."""
    known = values = None
    for block, piece, keys, numbers in runs_of(batches):
        if block < 0:
            known, values = keys, numbers
        else:
            yield batch_of([(block, piece, len(keys), pack_keys(keys), pack(values[np.searchsorted(known, keys)]))])


def with_scores(docs: DataFrame, trains: Column, text: str = "text") -> tuple[DataFrame, Shallow]:
    """Score every text by a model of those for which ``trains`` is true, and count the training words.

    The result has the columns of ``docs`` but the text, and

    - ``n_tokens``: the words of the text and one end; null and blank texts have the end alone
    - ``n_known``: those that occur in training texts
    - ``base_score``: the log10 chance of the tokens, drawn on their own by their counts plus one
    - ``score``: the log10 chance of the text under the context tree

    Letters A-Z count as lower case.  Words are told apart by 64-bit hashes.
    Underscores follow a new column's name if it is taken.
    """
    ship_package(docs.sparkSession)
    flag = free_name(docs, "trains")
    blocks = stored(as_blocks(docs.withColumn(flag, trains), text, flag), "blocks")
    lists = blocks.where(F.col("piece") != TEXTS)
    n_blocks = blocks.select("block").distinct().count()
    lanes = -(-n_blocks // LANE) or 1
    lane = F.pmod("block", F.lit(lanes)).cast("int")
    counts = lists.repartition("piece", lane).sortWithinPartitions("piece").mapInArrow(merge, ROWS)
    if lanes > 1:
        counts = counts.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, ROWS)
    counts = stored(counts, "counts")
    cells = counts.mapInArrow(summarise, "last double, node double, zeros double, ones double, below double")
    cells = cells.groupBy(F.col("last").cast("int"), F.col("node").cast("int")).agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).collect()
    shallow = Shallow(cells)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, numbers in _together(batches):
            grams = int(np.searchsorted(keys, WORD))
            if grams:
                logs = Tree(keys[:grams], numbers[:grams]).logs(shallow).astype(np.float32).astype(np.float64)  # packs into half the bytes
                numbers = np.concatenate((logs.view(np.int64), numbers[grams:]))
            yield batch_of([(-1, piece, at.stop - at.start, pack_keys(keys[at]), pack(numbers[at])) for piece, at in cut(keys)])

    values = counts.mapInArrow(evaluate, ROWS).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    asked = values.unionByName(lists.withColumn("lane", lane)).repartition("piece", "lane").sortWithinPartitions("piece", "lane", "block")
    answers = stored(asked.drop("lane").mapInArrow(answer, ROWS), "answers")
    both = answers.unionByName(blocks.where(F.col("piece") == TEXTS)).repartition(
        min(max(4 * n_blocks, 1), MOST_TASKS), "block").sortWithinPartitions("block", F.desc("piece"))  # few tasks get two blocks
    kept = [f for f in docs.schema.fields if f.name != text]
    names = [free_name(docs, name) for name in ("n_tokens", "n_known", "base_score", "score")]
    unit = math.log10(shallow.tokens + shallow.different + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, keys = None, [], None
        for batch in batches:
            for block, piece, size, data, numbers in zip(*(batch.column(c).to_pylist() for c in ("block", "piece", "size", "keys", "numbers"))):
                if block != now:
                    now, parts, keys = block, [], None
                if piece != TEXTS:
                    parts.append((unpack_keys(data, size), unpack(numbers, size, np.int64)))
                    continue
                if keys is None:
                    keys, found = map(np.concatenate, zip(*parts[::-1]))
                    parts = []
                for rows in pa.ipc.open_stream(data):
                    texts = Scored(rows.column(text))
                    logs = look_up(keys, found, texts.grams).view(np.float64)
                    seen = look_up(keys, found, texts.words)
                    columns = [texts.n_words + 1, texts.per_text(seen > 0, texts.n_words).astype(np.int64) + (shallow.texts > 0),
                               texts.per_text(np.log10(seen + 1) - unit, texts.n_words) + math.log10(shallow.texts + 1) - unit, texts.per_text(logs, texts.sizes)]
                    yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in kept), *map(pa.array, columns)], names=[*(f.name for f in kept), *names])

    new = [T.StructField(name, kind) for name, kind in zip(names, (T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType()))]
    return both.mapInArrow(score, T.StructType([*kept, *new])), shallow


def scored_documents(spark: SparkSession, data_dir: str, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Score of every document under a model of the documents that are not held out, one part in ``parts``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held_out, F.lit(False))
    scores, model = with_scores(docs.select("doc_id", held.alias("held_out"), "text"), ~F.col("held_out"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
