"""Credential spans against plain searches. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from tallyspark.llm import secrets as S

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def plain(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(S.KINDS[k], s, e) for s, k, e in sorted(found)]


def test_known_forms_match_plain_search():
    draw = random.Random(11)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", " ", "=", ":", '"', "'", "abc123", "AKIA", "Z9" * 9, "0f" * 12, "é", "ſecret", "\n", "=x"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        got = [(s["kind"], s["start"], s["end"]) for s in S.secret_spans(text.encode())]
        assert [s for s in got if s[0] != "literal"] == plain(text)


def literals(text):
    return [text[s["start"] : s["end"]] for s in S.secret_spans(text.encode()) if s["kind"] == "literal"]


def test_literals_are_judged_by_the_names_that_hold_them():
    assert literals('a = "Zq81-kfW2x"\nb = a\ndb.userPwd: b') == ["Zq81-kfW2x"]
    assert literals('private-key => \'Zq81kfW2x\'; color = "Zq81kfW2x"') == ["Zq81kfW2x"]
    assert literals('pwd = "changeme99"\npwd = get(1)\npwd = short\nnote: see chapter9x') == []
    assert literals("credentials=" + "k" * 200_000 + "9") == ["k" * 200_000 + "9"]


def test_quoted_literals_may_hold_brackets_spaces_and_quotes():
    assert literals('db_pwd = "p(9xKq!72w"') == ["p(9xKq!72w"]
    assert literals('passphrase = "correct horse battery staple"') == ["correct horse battery staple"]
    assert literals(r'userPwd = "a\"b-9xKq72" # note') == [r'a\"b-9xKq72']
    assert literals(r"pwd: 'it\'s-9xKq72', colour: 'deep-blue-9'") == [r"it\'s-9xKq72"]
    assert literals('pwd = "my-example-9X"') == ["my-example-9X"] and literals('pwd = "unclosed-9xKq72\n') == []
    assert literals('pwd = "' + "\\\\" * 100_000) == []


def test_every_row_is_kept(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", 6), (None, "Token = abcdef", 7)], "doc_id long, text string, secrets int")
    assert {r.secrets: len(r.secrets_) for r in S.with_secrets(docs).collect()} == {5: 0, 6: 0, 7: 1}
    assert S.with_secrets(docs.limit(0)).count() == 0
