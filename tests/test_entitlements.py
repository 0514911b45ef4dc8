"""Entitlement parsing and the change merge, checked against a plain replay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyspark.operators.access import apply_entitlement_changes
from tallyspark.plans.recipients import entitlement_history_job
from tallyspark.schema import ASSIGNABLE_ROLES
from tallyspark.sources.entitlements import invalid_grant_rows, load_entitlements
from tallyspark.sources.tables import read_table
from tallyspark.streaming import entitlement_stream as stream


def test_grant_json_forms(spark):
    # Made-up accounts covering every grant text form.
    raw = spark.createDataFrame([
        ("a", "A", "RGM", '"North"'), ("b", "B", "DSM", '["x", null, "y"]'), ("c", "C", "ASM", "[]"),
        ("d", "D", "ADMIN", "null"), ("e", "E", "SO", None), ("f", "F", "SO", "{broken"), ("g", "G", "SO", '["p", 3]'),
    ], "username string, display_name string, role string, filter_value string")
    got = {r.username: r.grants for r in load_entitlements(raw).collect()}
    assert got == {"a": ["North"], "b": ["x", "y"], "c": [], "d": None, "e": None, "f": None, "g": ["p"]}
    assert [r.username for r in invalid_grant_rows(raw).collect()] == ["f"]


def test_text_after_a_json_value_grants_nothing(spark):
    # Made-up malformed grants; none may give a territory, and every account is reported.
    texts = ['"South" x', '["a"] junk', '"South"], [', '"a"} x', '"a","b"', '"a"] ', ""] * 3
    raw = spark.createDataFrame([(f"u{i}", "U", "RGM", t) for i, t in enumerate(texts)], "username string, display_name string, role string, filter_value string")
    assert all(r.grants is None for r in load_entitlements(raw).collect())
    assert invalid_grant_rows(raw).count() == 21


def test_null_grants_are_stored_as_given(spark):
    users = spark.createDataFrame([("u", "U", "RGM", ["S1"])], "username string, display_name string, role string, grants array<string>")
    edit = spark.createDataFrame([(1, "edit", "u", "U", "RGM", ["S2", None])], "change_id long, action string, username string, display_name string, role string, grants array<string>")
    assert apply_entitlement_changes(users, edit)[0].first().grants == ["S2", None]


def replay(users: dict, changes: list) -> tuple[dict, list]:
    """Apply changes one at a time in id order, following the merge rules."""
    users = dict(users)
    rejected = []
    for ch in sorted(changes, key=lambda c: c["change_id"]):
        action, name = ch["action"], ch["username"]
        ok = True
        if action == "add":
            key = name.lower() if name is not None else None
            if not name or not ch["display_name"] or ch["role"] not in ASSIGNABLE_ROLES or key in users:
                ok = False
            else:
                users[key] = (ch["display_name"], ch["role"], None if ch["role"] == "ADMIN" else ch["grants"])
        elif action == "edit":
            if name not in users or name == "superadmin" or ch["role"] not in ASSIGNABLE_ROLES:
                ok = False
            else:
                users[name] = (ch["display_name"], ch["role"], None if ch["role"] == "ADMIN" else ch["grants"])
        elif action == "delete":
            if name not in users or name == "superadmin":
                ok = False
            else:
                del users[name]
        else:
            ok = False
        if not ok:
            rejected.append(ch["change_id"])
    return users, rejected


def test_merge_matches_replay(spark, sf001):
    start = load_entitlements(read_table(spark, sf001, "user_accounts"))
    changes = read_table(spark, sf001, "entitlement_changes")
    table, rejected = apply_entitlement_changes(start, changes)
    initial = {r.username: (r.display_name, r.role, r.grants) for r in start.collect()}
    plain = [r.asDict() for r in changes.collect()]
    want_users, want_rejected = replay(initial, plain)
    got_users = {r.username: (r.display_name, r.role, r.grants) for r in table.collect()}
    assert got_users == want_users
    assert sorted(r.change_id for r in rejected.collect()) == sorted(want_rejected)
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_merge_edge_cases(spark):
    # Made-up users and changes.
    start = spark.createDataFrame([
        ("superadmin", "Root", "SUPER_ADMIN", None), ("u1", "One", "SO", ["S1"]),
    ], "username string, display_name string, role string, grants array<string>")
    changes = spark.createDataFrame([
        (1, "add", "NewUser", "N", "ADMIN", ["x"]), (2, "add", "newuser", "N2", "SO", ["S2"]),
        (3, "edit", "superadmin", "R", "ADMIN", None), (4, "delete", "superadmin", None, None, None),
        (5, "ADD", "caps", "C", "SO", ["S3"]), (6, "add", " ", "Blank", "SO", ["S4"]), (7, "add", "", "E", "SO", None),
        (8, "edit", "u1", "One", "SUPER_ADMIN", None), (9, "delete", "u1", None, None, None),
        (10, "delete", "u1", None, None, None), (11, "add", "u1", "Back", "DSM", []),
    ], "change_id bigint, action string, username string, display_name string, role string, grants array<string>")
    table, rejected = apply_entitlement_changes(start, changes)
    got = {r.username: (r.display_name, r.role, r.grants) for r in table.collect()}
    assert got == {"superadmin": ("Root", "SUPER_ADMIN", None), "newuser": ("N", "ADMIN", None),
                   " ": ("Blank", "SO", ["S4"]), "u1": ("Back", "DSM", [])}
    assert sorted(r.change_id for r in rejected.collect()) == [2, 3, 4, 5, 7, 8, 10]


def test_history_follows_a_replay(spark, sf001):
    start = load_entitlements(read_table(spark, sf001, "user_accounts")).collect()
    changes = sorted(read_table(spark, sf001, "entitlement_changes").collect(), key=lambda c: c.change_id)
    users = {r.username: (r.display_name, r.role, r.grants) for r in start}
    want = {name: [[*row, None, None]] for name, row in users.items()}
    for i, change in enumerate(changes):
        name = change.username.lower() if change.action == "add" and change.username else change.username
        after, rejected = replay(users, [change.asDict()])
        if rejected:
            continue
        if name in users:
            want[name][-1][-1] = change.changed_at
        if name in after:
            want.setdefault(name, []).append([*after[name], change.changed_at, None])
        users = after
    got = {}
    for r in entitlement_history_job(spark, sf001).orderBy("username", "state_no").collect():
        got.setdefault(r.username, []).append([r.display_name, r.role, r.grants, r.valid_from, r.valid_to])
        assert r.state_no == len(got[r.username])
    assert got == want and {name for name, states in got.items() if states[-1][-1] is None} == set(users)


def test_stream_is_right_after_every_batch(spark, sf001, scratch):
    start = load_entitlements(read_table(spark, sf001, "user_accounts"))
    rows = read_table(spark, sf001, "entitlement_changes").collect()
    random.Random(9).shuffle(rows)
    batches = [rows[i : i + 60] for i in range(0, len(rows), 60)]
    stream.initialise(start, scratch)
    initial = {r.username: (r.display_name, r.role, r.grants) for r in start.collect()}
    frame = lambda batch: spark.createDataFrame(batch, stream.CHANGE_SCHEMA)

    def check(received):
        users, rejected = replay(initial, [r.asDict() for r in received])
        assert {r.username: (r.display_name, r.role, r.grants) for r in stream.current_users(spark, scratch).collect()} == users
        assert sorted(r.change_id for r in stream.rejected_log(spark, scratch).collect()) == sorted(rejected)

    received = []
    for number, batch in enumerate(batches):
        stream.apply_batch(spark, scratch, frame(batch), number + 1)
        received += batch
        check(received)
    stream.apply_batch(spark, scratch, frame(batches[-1]), len(batches))  # as after a restart
    check(received)
