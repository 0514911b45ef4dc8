"""Url verdicts against a plain search of all rules. All urls are made up for the tests."""

from __future__ import annotations

import random
import re

from tallyspark.llm import urls as U


def plain(url, rules):
    after = re.sub(r"(?s)^.*?://", "", url, count=1) if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h) + len(p), len(p), h, v, p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2] + best[4], best[3] if best else "allow"


def test_longest_rule_wins(spark):
    draw = random.Random(1)
    label = lambda: draw.choice(["a", "b", "www", "b-c", "x"])
    host = lambda n: ".".join(label() for _ in range(n))
    path = lambda: "/" + "".join(draw.choice(["en/", "e", "fr/", ""]) for _ in range(3))
    rules = {(host(draw.choice([1, 1, 2, 3])), draw.choice(["", path(), path()[:3]])): draw.choice(["allow", "block"]) for _ in range(25)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http{draw.choice(['', 's'])}://{host(draw.choice([1, 2, 3, 4]))}{path()}{draw.choice(['', '?q=/en/', '#://x'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "http://A.B?x", "x\n://a.b/en/", urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in U.judge_urls(pages, spark.createDataFrame(rules, U.RULE_SCHEMA)).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}
    assert U.judge_urls(pages.limit(0), spark.createDataFrame(rules, U.RULE_SCHEMA)).count() == 0
    assert {r.verdict for r in U.judge_urls(pages, spark.createDataFrame([], U.RULE_SCHEMA)).collect()} == {"allow"}
