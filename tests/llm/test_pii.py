"""Personal data against plain searches. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from tallyspark.llm import pii as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    found = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if counts(k, m[0])]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def test_well_formed_data_matches_plain_search(spark):
    draw = random.Random(13)
    parts = ["a", "é", "@", ".", "b-c", "_", " ", "+", "+1 ", "(269) 555-3296", "12", "255", "256", "0", "4111111111111111", "1.2.3.4", "x@y.zz", "-", "\n", "00001", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(3000)]
    texts += [None, "", "1" * 100_000, "a" * 100_000, "a@b" + ".c" * 30_000, "1 " * 50_000, "+1" * 30_000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "personal_data long, text string").repartition(8)
    for r in P.with_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal_data_ if s.sure] == plain(r.text), r.text[:200]
    assert P.with_personal_data(docs.limit(0)).count() == 0


def test_addresses_with_zero_parts_are_well_formed(spark):
    spans = ["10.0.0.1", "0.0.0.0", "001.002.003.000", "127.0.0.1", "00.00.00.256", "1.2.3.0256", "0" * 4000 + ".0.0.0"]
    found = P.with_personal_data(spark.createDataFrame([(s,) for s in spans], "text string")).collect()
    assert {r.text for r in found if any(s.kind == "ip" and s.sure for s in r.personal_data)} == {s for s in spans if counts("ip", s)}


def test_classifier_adds_what_labelers_agree_on(spark):
    draw = random.Random(14)
    number = lambda: f"{draw.randrange(200, 999)}-{draw.randrange(100, 999)}-{draw.randrange(1000, 9999)}"
    rows = [(i, f"please call my phone {number()} today") for i in range(60)] + [(100 + i, f"part 0{i % 90 + 10}.{i % 900 + 100}.{1000 + i} in stock") for i in range(60)]
    found = P.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if any(s.kind == "local" for s in r.personal_data)} == set(range(60))


def test_time_follows_the_number_of_matches(spark):
    # Made-up table dump: a search whose time grew with the square would run for hours.
    draw = random.Random(15)
    text = ", ".join(draw.choice(["10.0.0.7", "a@b.cc"]) if i % 500 == 0 else str(draw.randrange(10, 99999)) for i in range(200_000))
    spans = P.with_personal_data(spark.createDataFrame([(text,)], "text string")).first().personal_data
    assert [(s.kind, s.start, s.end) for s in spans if s.sure] == plain(text) and len(spans) >= 400
