"""Credentials in texts, found by their form and by the names they are assigned to.

Known forms are matched directly.  Beyond them, assignments in source code
and configuration are read as pairs of a name and a literal.  A name that is
assigned another name takes over its literal, and each literal is scored by
the most sensitive name that holds it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.common import chunks, free_name, read_table, ship_package
from tallyspark.llm.words import ASCII_LOWER

KINDS = ("assign", "access", "hex", "literal")
# Matched against text with A-Z in lower case.
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_HINTS = ("passw", "secret", "token", "api")
_HEX_FLAGS = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))

#: A name, a sign of assignment, and a literal: in double or single quotes, where a backslash keeps a quote from ending it, or bare.
PAIR = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|=|:)[ \t]*+"""
                  r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([^\s"',;#]++))""", re.ASCII)
#: How strongly a part of a name says that its value is secret.
NAME_WEIGHTS = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3, "apikey": 3,
                "token": 2, "auth": 2, "private": 2, "access": 1, "api": 1, "key": 1}
#: How values begin that stand for a secret to be filled in.
PLACEHOLDERS = ("example", "changeme", "placeholder", "your", "xxxx", "****", "<", "${", "{{")
LEAST_SCORE, LEAST_LENGTH = 4, 8


def name_score(name: str) -> int:
    """The summed weights of a name's parts: words split at capitals, digits, dots, hyphens and underscores."""
    return sum(NAME_WEIGHTS.get(p.lower(), 0) for p in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name))


def literal_score(value: str, quoted: bool) -> int:
    """0 for values that cannot be secrets, else one for each sort of character it mixes.

    A bare value with a bracket is a call, not a literal.
    """
    if len(value) < LEAST_LENGTH or value.lower().startswith(PLACEHOLDERS) or (not quoted and "(" in value):
        return 0
    return sum(any(test(c) for c in value) for test in (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum()))


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that a sensitive name holds, directly or through other names."""
    held: dict[str, tuple[int, int]] = {}
    names: dict[tuple[int, int], int] = {}
    for m in PAIR.finditer(text):
        group = m.lastindex
        span = held.get(m[4]) if group == 4 and m[4] in held else m.span(group)
        held[m[1]] = span
        names[span] = max(names.get(span, 0), name_score(m[1]))
    return [s for s, score in names.items() if score >= 2 and (form := literal_score(text[slice(*s)], text[s[0] - 1] in "\"'")) and score + form >= LEAST_SCORE]


def secret_spans(raw: bytes | None) -> list[dict]:
    """All spans of a UTF-8 text by start, then by kind, in characters."""
    if not raw:
        return []
    text, low = raw.decode(), raw.translate(ASCII_LOWER)
    found = []
    if any(h.encode() in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(low.decode()) if len(m[1]) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"1" * 24 in raw.translate(_HEX_FLAGS):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if b"=" in raw or b":" in raw:
        known = sorted(found)
        found += [(a, 3, b) for a, b in assigned_literals(text) if not any(s < b and a < e for s, _, e in known)]
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(found)]


def with_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add an array of ``kind``, ``start`` and ``end`` to every row; null texts have none.

    Underscores follow the column's name if it is taken.
    """
    ship_package(docs.sparkSession)
    name = free_name(docs, name)
    kind = T.StructType.fromDDL("spans array<struct<kind:string,start:long,end:long>>")["spans"].dataType
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            spans = pa.array([secret_spans(t) for t in batch.column(text).cast(pa.binary()).to_pylist()], arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], names=[*batch.schema.names, name])

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(name, kind)]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of credentials in every document."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(text(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"), text("secrets").alias("spans"))
