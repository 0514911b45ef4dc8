"""The nightly publication against plain Python over the prepared lines."""

from __future__ import annotations

import csv
import glob
from collections import Counter, defaultdict
from datetime import timedelta
from urllib.parse import unquote

import pytest

from tallyspark.plans import publication
from tallyspark.plans.inputs import latest_stamp_text, prepared
from tallyspark.plans.recipients import apply_entitlement_changes_job
from tallyspark.schema import ROLE_SCOPE_COLUMN


def scopes(lines):
    """A function that gives the lines of a user."""
    by_value = defaultdict(list)
    for row in lines:
        for column in ROLE_SCOPE_COLUMN.values():
            by_value[column, row[column]].append(row)

    def scope(user):
        if user.role in ("SUPER_ADMIN", "ADMIN"):
            return lines
        return [r for grant in set(user.grants or []) for r in by_value[ROLE_SCOPE_COLUMN.get(user.role), grant]]

    return scope


def plain_figures(own):
    if not own:
        return None, 0, 0, 0, 0, 0, 0, 0
    last = max(r.inv_date for r in own)
    own = [r for r in own if r.inv_date > last - timedelta(days=7)]
    day = [r for r in own if r.inv_date == last]
    tonnes = lambda rows: float(sum(r.qty_kg or 0 for r in rows)) / 1000
    distinct = lambda c: len({r[c] for r in day} - {None})
    return (last, tonnes(day), float(sum(r.net_value or 0 for r in day)), distinct("inv_num"), distinct("bp_code"), distinct("product_category"),
            tonnes(r for r in own if r.inv_date == last - timedelta(days=1)), tonnes(own))


def files(folder):
    """Each user's report as rows of text."""
    found = {}
    for path in glob.glob(f"{folder}/reports/username=*/*.csv"):
        name = unquote(path.split("username=")[1].split("/")[0])
        assert name not in found
        with open(path, newline="", encoding="utf-8") as file:
            found[name] = list(csv.DictReader(file))
    return found


def test_publication(spark, odd_dir, scratch, monkeypatch):
    figures = publication.publish(spark, odd_dir, scratch).collect()
    lines, users = prepared(spark, odd_dir).collect(), apply_entitlement_changes_job(spark, odd_dir).collect()
    stamp = spark.range(1).select(latest_stamp_text(spark, odd_dir)).first()[0]
    got, scope = {r.username: r for r in figures}, scopes(lines)
    assert len(got) == len(figures) and got.keys() == {u.username for u in users}
    reports = files(f"{scratch}/runs/{publication.latest_publication(spark, scratch).run_id}")
    for user in users:
        row = got[user.username]
        assert row.role == user.role and row.refreshed_text == stamp
        want = plain_figures(scope(user))
        assert tuple(row[2:10])[0] == want[0] and tuple(row[3:10]) == pytest.approx(want[1:])
        report = reports.pop(user.username, [])
        assert len(report) == row.categories
        assert sum(float(r["Total_Tonnes"]) for r in report) == pytest.approx(row.total_tonnes)
        assert report == sorted(report, key=lambda r: -float(r["Total_Tonnes"]))
    assert not reports

    # A run over other data that stops before its record leaves everything as published.
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publication, "_record", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            publication.publish(spark, odd_dir.replace("odd", "sf0.001"), scratch)
    assert sorted(publication.read_published(spark, scratch, "figures").collect()) == sorted(figures)
    rows = lambda df: Counter(map(tuple, df.drop("inv_month").collect()))
    assert rows(publication.read_published(spark, scratch, "prepared")) == rows(prepared(spark, odd_dir))
    assert sorted(publication.publish(spark, odd_dir, scratch).collect()) == sorted(figures)


def test_nothing_published(spark, scratch):
    with pytest.raises(FileNotFoundError):
        publication.read_published(spark, scratch, "figures")
