"""Token counts under a unigram model, with work shared between words.

Texts are split into pre-tokens.  A pre-token's count is that of its most
probable split into vocabulary pieces.  The distinct pre-tokens of a batch are
walked in sorted order, which visits their trie depth first: the best scores
of a shared prefix are computed once and kept while its words are visited.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.llm.common import chunks, free_name, read_table, ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# Counts that a task keeps for later batches.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Pieces and their log-probabilities from a file of ranks.

    The file has no probabilities, so they follow Zipf's law: a piece is as
    probable as the inverse of its rank, from 1.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) + 1 for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / r for r in ranks.values()))
    return {piece: -math.log(rank) - total for piece, rank in ranks.items()}


def count_pieces(words: list[bytes], scores: dict[bytes, float]) -> list[int]:
    """The number of pieces in the best split of each word; ``words`` are distinct and sorted.

    Ties go to the longer last piece.  A byte that no piece covers counts as one piece.
    """
    longest = max(map(len, scores), default=1)
    best, pieces, counts, last = [0.0], [0], [], b""
    for word in words:
        shared = 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, n = best[end - 1] - 1e3, pieces[end - 1] + 1
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(n)
        counts.append(pieces[len(word)])
        last = word
    return counts


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every row's text; 0 for null. Underscores follow the column's name if it is taken."""
    ship_package(docs.sparkSession)
    name = free_name(docs, name)
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(PATTERN).findall, {}
        for batch in chunks(batches, text):
            texts = [split(t or "") for t in batch.column(text).to_pylist()]
            new = {w for words in texts for w in words if w not in known}
            if len(known) + len(new) > REMEMBERED:
                known, new = {}, {w for words in texts for w in words}
            ordered = sorted((w.encode(), w) for w in new)
            known.update(zip((w for _, w in ordered), count_pieces([b for b, _ in ordered], sent.value)))
            totals = pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, totals], names=[*batch.schema.names, name])

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with the vocabulary in the folder named by ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return with_token_counts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
