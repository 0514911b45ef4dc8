"""Personal data in texts, by weak supervision and built-in Spark functions only.

Well-formed e-mail addresses, network addresses, payment cards and phone
numbers always count.  Looser candidates, such as a phone number without its
country or a card number with a wrong digit, are judged by three labelers: the
candidate's form, lists of known parts, and the words before it.  How far each
labeler can be trusted is estimated by expectation-maximisation from how they
agree.  The result labels all candidates, and these train the classifier that
decides: a naive Bayes model of a candidate's shape and surroundings.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.common import free_name, read_table, stored

# Possessive quantifiers and look-behinds give the leftmost matches of the plain
# patterns in one pass, without trying again inside a run that has failed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "local")
LOCAL_PHONE = r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

CONTEXT_WORDS = {
    "email": r"(?i)\b(e-?mail|mail|contact|write)\b", "ip": r"(?i)\b(ip|address|host|server|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit)\b", "phone": r"(?i)\b(phone|tel|call|mobile|fax|cell)\b",
    "local": r"(?i)\b(phone|tel|call|mobile|fax|cell)\b",
}
#: Known parts: top-level domains, private network ranges, card issuers' first digits, country and area codes.
GAZETTEERS = {
    "email": r"(?i)\.(com|net|org|edu|gov|info|io|de|fr|es|uk)$", "ip": r"^(10|127|172|192)\.", "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])", "local": r"^\(?[2-9]",
}
BEFORE, LEAST_CHANCE, EM_ROUNDS = 30, 0.9, 50


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _well_formed(kind: str, span: Column) -> Column:
    """Whether a match of the kind's pattern counts whatever the labelers say."""
    if kind == "ip":
        return span.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.length(_digits(span)).between(12, 19) & F.call_function("luhn_check", _digits(span))
    if kind == "phone":
        return F.length(_digits(span)).between(9, 15)
    return F.lit(kind == "email")


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """The sum of each item and all before it.

    Each round adds the item as many places back as rounds have covered, twice
    as many each time.  An array that grew item by item would be copied at
    every step.
    """
    places = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + F.lit(1))).cast("int"))
    earlier = lambda sums, k: F.slice(F.concat(F.array_repeat(F.lit(0), F.call_function("shiftleft", F.lit(1), k)), sums), F.lit(1), F.size(sums))
    return F.aggregate(places, numbers, lambda sums, k: F.zip_with(sums, earlier(sums, k), lambda a, b: a + b))


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind as an array of ``kind``, ``order``, ``start``, ``end`` (in characters), ``span`` and ``before``."""
    pattern = PATTERNS.get(kind, LOCAL_PHONE)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("span"))

    def placed(pairs: Column) -> Column:
        length = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["span"]), F.lit(0))
        return F.zip_with(pairs, _computed_once(F.transform(pairs, length), _running_sums), lambda pair, end: F.struct(
            F.lit(kind).alias("kind"), F.lit(KINDS.index(kind)).alias("order"), (end - F.length(pair["span"])).alias("start"), end.alias("end"),
            pair["span"].alias("span"), F.right(pair["gap"], F.lit(BEFORE)).alias("before")))

    found = F.filter(_computed_once(pairs, placed), lambda match: match["span"].isNotNull())  # the last gap has no match after it
    none = F.array().cast("array<struct<kind:string,order:int,start:int,end:int,span:string,before:string>>")
    hint = {"email": "@", "phone": "+"}.get(kind)
    return F.when(F.contains(text, F.lit(hint)) if hint else text.rlike(pattern), found).otherwise(none)


def with_candidates(docs: DataFrame, text: str = "text", name: str = "found") -> DataFrame:
    """Add an array of all matches of all kinds to every row. Null texts have none."""
    return docs.withColumn(name, F.concat(*(_matches(F.coalesce(text, F.lit("")), kind) for kind in KINDS)))


def _by_kind(found: Column, value) -> Column:
    return F.coalesce(*(F.when(found["kind"] == k, value(k)) for k in KINDS))


def _sure(found: Column) -> Column:
    return _by_kind(found, lambda k: _well_formed(k, found["span"]))


def _votes(found: Column) -> list[Column]:
    """What the labelers say: 1 for, 0 nothing, -1 against."""
    ten = F.length(_digits(found["span"])) == 10
    return [_by_kind(found, lambda k: F.when(_well_formed(k, found["span"]) | (ten & F.lit(k == "local")), 1).otherwise(-1)).alias("form"),
            _by_kind(found, lambda k: F.when(found["span"].rlike(GAZETTEERS[k]), 1).otherwise(-1)).alias("known"),
            _by_kind(found, lambda k: F.when(found["before"].rlike(CONTEXT_WORDS[k]), 1).otherwise(0)).alias("context")]


def _features(found: Column) -> list[Column]:
    """What the classifier sees, as texts that start with the kind. Each has few values, whatever the corpus holds."""
    digits = F.least(F.length(_digits(found["span"])), F.lit(20))
    shape = F.regexp_replace(F.regexp_replace(F.left(found["span"], F.lit(2)), "[0-9]", "0"), "[A-Za-z]", "a")
    return [F.concat_ws("|", found["kind"], F.lit(name), value.cast("string")) for name, value in (
        ("digits", digits), ("shape", shape), ("last", F.regexp_extract(found["before"], r"([A-Za-z]?)[^A-Za-z]*$", 1) != ""),
        ("context", _by_kind(found, lambda k: found["before"].rlike(CONTEXT_WORDS[k]))), ("known", _by_kind(found, lambda k: found["span"].rlike(GAZETTEERS[k]))))]


def labeler_chances(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """The chance that candidates with each pattern of votes are real, by expectation-maximisation.

    Labelers are taken as independent given the truth.  The first guess is the share of votes in favour.
    """
    chance = {p: min(0.9, max(0.1, (1 + sum(p) / len(p)) / 2)) for p in patterns}
    for _ in range(EM_ROUNDS):
        weight = [sum(n * (chance[p] if real else 1 - chance[p]) for p, n in patterns.items()) for real in (0, 1)]
        rate = lambda i, vote, real: (1 + sum(n * (chance[p] if real else 1 - chance[p]) for p, n in patterns.items() if p[i] == vote)) / (3 + weight[real])
        table = {(i, v, r): math.log(rate(i, v, r)) for p in patterns for i, v in enumerate(p) for r in (0, 1)}
        odds = {p: math.log((1 + weight[1]) / (1 + weight[0])) + sum(table[i, v, 1] - table[i, v, 0] for i, v in enumerate(p)) for p in patterns}
        chance = {p: 1 / (1 + math.exp(-max(-50.0, min(50.0, o)))) for p, o in odds.items()}
    return chance


def train(found: DataFrame, name: str = "found") -> dict[str, float]:
    """Fit the classifier on all candidates: the log-odds of every value of its features, and of every kind.

    There are at most 12 patterns of votes for each kind, and a few hundred values in all.
    """
    single = stored(found.select(F.explode(name).alias("x")).select(F.col("x.kind"), *_votes(F.col("x")), F.array(*_features(F.col("x"))).alias("values"))
                    .groupBy("kind", "form", "known", "context", "values").agg(F.count(F.lit(1)).alias("n")), "pii-candidates")
    counted = single.groupBy("kind", "form", "known", "context").agg(F.sum("n").alias("n")).collect()
    chances = {(k, *p): c for k in KINDS for p, c in labeler_chances({(r.form, r.known, r.context): r.n for r in counted if r.kind == k}).items()}
    if not chances:
        return {}
    labels = found.sparkSession.createDataFrame([(*p, c) for p, c in chances.items()], "kind string, form int, known int, context int, chance double")
    sums = single.join(F.broadcast(labels), ["kind", "form", "known", "context"]).select(
        F.explode(F.concat("values", F.array("kind"))).alias("value"), (F.col("n") * F.col("chance")).alias("real"), (F.col("n") * (1 - F.col("chance"))).alias("other"))
    sums = {r.value: (r.real, r.other) for r in sums.groupBy("value").agg(F.sum("real").alias("real"), F.sum("other").alias("other")).collect()}
    odds = {}
    for value, (real, other) in sums.items():
        kind = value.split("|")[0]
        base = (0.0, 0.0) if value == kind else sums[kind]
        odds[value] = math.log((real + 0.5) / (other + 0.5)) - math.log((base[0] + 1) / (base[1] + 1))
    return odds


def counted_spans(found: Column, odds: dict[str, float]) -> Column:
    """The candidates that count: well-formed ones, and those with a chance of ``LEAST_CHANCE`` or more."""
    table = F.create_map(*(F.lit(x) for pair in ({"": 0.0} | odds).items() for x in pair))
    score = lambda x: sum((F.coalesce(table[v], F.lit(0.0)) for v in _features(x)), F.coalesce(table[x["kind"]], F.lit(0.0)))
    kept = F.filter(found, lambda x: _sure(x) | (score(x) >= math.log(LEAST_CHANCE / (1 - LEAST_CHANCE))))
    return F.array_sort(F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["order"].alias("order"), x["kind"].alias("kind"), x["end"].alias("end"), _sure(x).alias("sure"))))


def with_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add an array of ``start``, ``order``, ``kind``, ``end`` and ``sure`` to every row, by start and then by kind.

    ``sure`` tells well-formed data from what the classifier added.
    Underscores follow the column's name if it is taken.
    """
    name = free_name(docs, name)
    odds = train(with_candidates(docs.select(F.col(text).alias("text"))))
    found = with_candidates(docs, text, name)
    return found.withColumn(name, counted_spans(F.col(name), odds))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = stored(with_candidates(docs.select("doc_id", "text")).drop("text"), "pii-found")
    judged = found.select("doc_id", counted_spans(F.col("found"), train(found)).alias("found"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("found", lambda s: s["sure"])
    return judged.select("doc_id", *(F.size(F.filter(sure, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS),
                         F.sha2(text(sure), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))
