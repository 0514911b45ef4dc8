"""Token counts against a search of all splits. All words are made up for the tests."""

from __future__ import annotations

import os
import random

from tallyspark.llm import tokens as K


def plain(word, scores):
    """The best score of all splits, and the numbers of pieces that reach it."""
    if not word:
        return 0.0, {0}
    options = [(scores[word[i:]] + best, {n + 1 for n in counts}) for i in range(len(word)) if word[i:] in scores for best, counts in [plain(word[:i], scores)]]
    top = max(o[0] for o in options)
    return top, set().union(*(c for s, c in options if abs(s - top) < 1e-9))


def test_shared_prefixes_give_the_best_split():
    draw = random.Random(12)
    word = lambda n: bytes(draw.choices(b"abc", k=n))
    scores = {bytes([b]): -5.0 - draw.random() for b in b"abc"} | {word(draw.randrange(2, 5)): -3 - 3 * draw.random() for _ in range(25)}
    words = sorted({word(draw.randrange(0, 9)) for _ in range(300)})
    for w, n in zip(words, K.count_pieces(words, scores)):
        assert n in plain(w, scores)[1]
    assert K.count_pieces([b"a?a"], {b"a": -1.0}) == [3]


def test_counts_of_rows(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], K.VOCABULARY)
    texts = ["the cat and the hat", None, "", "É Ω 12", " " * 50, "the cat and the hat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string")
    monkeypatch.setattr(K, "REMEMBERED", 3)
    got = {r.n_tokens: r.n_tokens_ for r in K.with_token_counts(docs, path).collect()}
    assert got[0] == got[5] == 5 and got[1] == got[2] == 0 and got[3] >= 3
    assert K.with_token_counts(docs.limit(0), path).count() == 0
