"""Rules that keep documents resembling trusted text.

Character sequences of every text are hashed into buckets.  Their frequencies
in trusted documents and in the whole corpus give two multinomials, and a
document's score is the mean log-likelihood ratio of its sequences.  Simple
surface counts reject very short and very repetitive texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import chunks, free_name, read_table, ship_package
from tallyspark.llm.words import NOT_SPACE, Texts, mix

GRAM_BYTES = 4
BUCKET_BITS = 18
#: Documents whose sequences are, in the mean, under half as likely in trusted text as in the corpus are rejected.
LEAST_RATIO = -0.7
#: Trusted text is taken from at most this many labelled documents, chosen by a hash of their id.
TRUSTED_DOCUMENTS = 10_000
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the byte sequence that starts at each place, and the owner of each (places within one text)."""
    data = texts.data.astype(np.uint64)
    n = max(0, len(data) - GRAM_BYTES + 1)
    code = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM_BYTES):
        code = code << np.uint64(8) | data[i : i + n]
    lengths = np.maximum(texts.ends - texts.starts - GRAM_BYTES + 1, 0)
    places = np.arange(lengths.sum()) + np.repeat(texts.starts - np.cumsum(lengths) + lengths, lengths)
    return (mix(code[places]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.repeat(np.arange(len(texts)), lengths)


def gram_counts(docs: DataFrame, trusted: Column, text: str = "text") -> DataFrame:
    """Counts ``n_all`` and ``n_trusted`` of each ``bucket`` over all rows, and over those where ``trusted`` holds."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in chunks(batches, "text"):
            buckets, owner = _grams(Texts(batch.column("text")))
            total[0] += np.bincount(buckets, minlength=total.shape[1])
            good = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            total[1] += np.bincount(buckets[good[owner]], minlength=total.shape[1])
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], names=["bucket", "n_all", "n_trusted"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    return rows.mapInArrow(count, "bucket long, n_all long, n_trusted long").groupBy("bucket").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of every bucket, trusted against all, with one count added to each.

    The table has one number for each of the ``2 ** BUCKET_BITS`` buckets, whatever the corpus holds.
    All are 0 if no row is trusted.
    """
    table = counts.toArrow()
    n = np.zeros((2, 1 << BUCKET_BITS))
    n[:, table.column("bucket").to_numpy()] = table.column("n_all").to_numpy(), table.column("n_trusted").to_numpy()
    if not n[1].any():
        return np.zeros(n.shape[1], dtype=np.float32)
    share = (n + 1) / (n.sum(axis=1, keepdims=True) + n.shape[1])
    return np.log(share[1] / share[0]).astype(np.float32)


def surface_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Surface figures of each text; words are runs of anything but ASCII white space.

    ``word_chars`` counts characters in words, ``n_symbols`` those of
    ``SYMBOLS``, ``n_dup_lines`` lines with a word that equal an earlier line,
    and ``n_repeat_words`` words in 3-word sequences that occur more than once.
    """
    starts, ends = texts.runs(NOT_SPACE)
    owner = texts.owner(starts)
    words = texts.hashes(starts, ends)
    repeats = np.zeros(len(words) + 2, dtype=bool)
    if len(words) > 2:
        inside = owner[2:] == owner[:-2]
        triples = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
        triples = mix(triples + owner[:-2].astype(np.uint64))
        _, number, times = np.unique(triples, return_inverse=True, return_counts=True)
        # Sequences that run into the next text are hashed with the first text's number, so drop them from the counts.
        times = times - np.bincount(number[~inside], minlength=len(times))
        again = inside & (times[number] > 1)
        for shift in range(3):
            repeats[shift : shift + len(again)] |= again
    breaks = np.flatnonzero(texts.data == 10)
    first = np.concatenate(([0], breaks[:-1] + 1)) if len(breaks) else breaks
    used = np.searchsorted(starts, breaks) > np.searchsorted(starts, first)
    first, breaks = first[used], breaks[used]
    line_owner = texts.owner(first)
    lines = mix(texts.hashes(first, breaks) + line_owner.astype(np.uint64))
    _, kept = np.unique(lines, return_index=True)
    n = len(texts)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.per_text(NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(_IS_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[kept], minlength=n),
        "n_repeat_words": np.bincount(owner[repeats[: len(owner)]], minlength=n),
    }


def judged(docs: DataFrame, ratios: np.ndarray, least: float = LEAST_RATIO, text: str = "text") -> DataFrame:
    """Add a struct column ``verdict`` (underscores follow if the name is taken) to every row.

    It has the fields of ``surface_counts``, ``ratio`` (mean log-likelihood
    ratio; 0 for texts of under ``GRAM_BYTES`` bytes), ``base_failed`` (under 50
    words, or over half of them in repeats) and ``kept``.  Null texts have no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(ratios)
    name = free_name(docs, "verdict")
    fields = T.StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", ratio double, base_failed boolean, kept boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            texts = Texts(batch.column(text))
            buckets, owner = _grams(texts)
            score = np.bincount(owner, weights=sent.value[buckets], minlength=len(texts))
            found = surface_counts(texts)
            found["ratio"] = score / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
            found["base_failed"] = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            found["kept"] = ~found["base_failed"] & (found["ratio"] >= least)
            column = pa.StructArray.from_arrays([pa.array(found[f.name]) for f in fields], names=fields.names)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField(name, fields)]))


def judge_against_trusted(docs: DataFrame, labels: DataFrame, least: float = LEAST_RATIO, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every row of ``docs`` with the documents that ``labels`` gives ``quality`` 1 as trusted text.

    An id that is labelled more than once is trusted if no label says otherwise.
    At most ``TRUSTED_DOCUMENTS`` ids are used, so that no text is moved to find
    them.  The corpus side counts every row.
    """
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).select("doc_id", F.lit(True).alias("trusted"))
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(good), "doc_id", "left")
    return judged(docs, log_ratios(gram_counts(known, F.col("trusted"))), least, text)


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_RATIO, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns."""
    found = judge_against_trusted(docs, labels, least, doc_id, text)
    return found.where(F.col(found.columns[-1])["kept"]).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts, likelihood ratio and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_against_trusted(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", *(f"verdict.{c}" for c in (*COUNTS, "base_failed", "kept", "ratio")))
