"""Row-level security for many users at once, and entitlement maintenance.

Each user is reduced to scope keys: ``('*', '*')`` for admins, otherwise one
(hierarchy column, granted value) pair per grant.  Each line carries the keys
it falls under (its rgm, dsm, asm and so values), so pairing lines with users
is an equi-join against a small, size-checked broadcast of user keys: no
cross join, no OR condition and no shuffle of the lines.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.measures import tonnes_of
from tallyspark.schema import ADMIN_ROLES, ASSIGNABLE_ROLES, HIERARCHY, PROTECTED_USER, ROLE_SCOPE_COLUMN

ALL = "*"


def _role_level(role: Column) -> Column:
    mapping = F.create_map(*[x for r, c in ROLE_SCOPE_COLUMN.items() for x in (F.lit(r), F.lit(c))])
    return mapping[role]


def grant_keys(users: DataFrame) -> DataFrame:
    """(username, level, value) for every distinct grant of a scoped role."""
    scoped = users.where(F.col("role").isin(list(ROLE_SCOPE_COLUMN)))
    return (
        scoped.select("username", _role_level(F.col("role")).alias("level"), F.explode("grants").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def admin_keys(users: DataFrame) -> DataFrame:
    return users.where(F.col("role").isin(ADMIN_ROLES)).select(
        "username", F.lit(ALL).alias("level"), F.lit(ALL).alias("value")
    )


def line_keys(include_all: bool) -> Column:
    """The scope keys of a line, as an array of (level, value) structs."""
    entries = [F.struct(F.lit(c).alias("level"), F.col(c).alias("value")) for c in HIERARCHY]
    if include_all:
        entries.append(F.struct(F.lit(ALL).alias("level"), F.lit(ALL).alias("value")))
    return F.array(*entries)


def pair_with_users(lines: DataFrame, keys: DataFrame, include_all: bool) -> DataFrame:
    """Each line once per user whose keys it matches (grants are distinct, so once).

    The user keys are small (users x grants); the planner broadcasts them by
    its size threshold, so the lines are never shuffled for the join.
    """
    exploded = lines.withColumn("_key", F.explode(line_keys(include_all))).withColumns(
        {"_level": F.col("_key.level"), "_value": F.col("_key.value")}
    ).drop("_key")
    k = keys.select("username", F.col("level").alias("_level"), F.col("value").alias("_value"))
    return exploded.join(k, ["_level", "_value"], "inner").drop("_level", "_value")


def scope_by_entitlements(prepared: DataFrame, users: DataFrame) -> DataFrame:
    """Every prepared line paired with every user entitled to see it."""
    keys = grant_keys(users).unionByName(admin_keys(users))
    pairs = pair_with_users(prepared, keys, include_all=True)
    return pairs.select("username", *prepared.columns)


def scoped_lines(prepared: DataFrame, users: DataFrame) -> DataFrame:
    """Lines, or sums of lines, paired with the non-admin users who may see them."""
    pairs = pair_with_users(prepared, grant_keys(users), include_all=False)
    return pairs.select("username", *prepared.columns)


def summed(prepared: DataFrame, *columns: str) -> DataFrame:
    """Lines summed by the sales hierarchy and ``columns``, under the columns' own names.

    Reports over these sums equal those over the lines, as long as they group,
    count or filter by nothing else.  There are far fewer sums than lines to
    pair with users.
    """
    measures = [F.sum(c).alias(c) for c in ("qty_kg", "net_value", "qty_cases")]
    return prepared.groupBy(*dict.fromkeys([*HIERARCHY, *columns])).agg(*measures, F.min("line_seq").alias("line_seq"))


def for_admins(report: DataFrame, users: DataFrame) -> DataFrame:
    """A report over all lines, copied to every admin.

    A scalar subquery supplies the admins, whose list is small.
    """
    names = admin_keys(users).agg(F.sort_array(F.collect_list("username"))).scalar()
    return report.withColumn("username", F.explode(names))


def per_user(sums: DataFrame, users: DataFrame, compute: Callable[[DataFrame, Sequence[str]], DataFrame]) -> DataFrame:
    """Run a report for every user's scope in one job.

    ``sums`` are lines that have been ``summed``.  Non-admin users get the
    report of their own scope, grouped by username.  The admin scope is the
    same for all admins, so it is computed once.
    """
    own = compute(scoped_lines(sums, users), ["username"])
    everything = compute(sums.withColumn("_scope", F.lit(ALL)), ["_scope"]).drop("_scope")
    return own.unionByName(for_admins(everything, users).select(*own.columns))


def per_user_latest_day(prepared: DataFrame, users: DataFrame, compute: Callable[[DataFrame, Sequence[str]], DataFrame],
                        *columns: str) -> DataFrame:
    """Run a report for every user over the latest day in their scope, ``snapshot_date``.

    Each user's day comes from the latest day of every place in the hierarchy.
    Users are then paired with the sums of that day alone.  Only the last day
    of each place is summed, as no other can be a user's latest.
    """
    days = prepared.groupBy(*HIERARCHY).agg(F.max("inv_date").alias("inv_date"))
    latest = scoped_lines(days, users).groupBy("username").agg(F.max("inv_date").alias("inv_date"))
    keys = grant_keys(users).join(latest, "username").withColumnsRenamed({"level": "_level", "value": "_value"})
    # The broadcast side has one row for each place in the hierarchy.
    recent = lines_near_latest_day(prepared, F.broadcast(latest_days(prepared)), 0)
    sums = summed(recent, "inv_date", *columns)
    keyed = sums.select("*", F.inline(line_keys(include_all=False)).alias("_level", "_value"))
    own = keyed.join(keys, ["_level", "_value", "inv_date"]).drop("_level", "_value")
    whole = summed(prepared.where(F.col("inv_date") == prepared.agg(F.max("inv_date")).scalar()), "inv_date", *columns)
    reports = compute(own, ["username", "inv_date"]), for_admins(compute(whole, ["inv_date"]), users)
    return reports[0].unionByName(reports[1].select(*reports[0].columns)).withColumnRenamed("inv_date", "snapshot_date")


def latest_days(prepared: DataFrame) -> DataFrame:
    """The latest invoice date of every place in the hierarchy."""
    return prepared.groupBy(*HIERARCHY).agg(F.max("inv_date").alias("latest_date"))


def lines_near_latest_day(prepared: DataFrame, days: DataFrame, days_before: int) -> DataFrame:
    """All lines that a report over the latest day of any user's scope, and some days before it, can need.

    A user's latest day is that of one of their places, and no earlier than
    that of the others, so each place's own last days are enough.
    """
    recent = F.col("inv_date") >= F.date_sub("latest_date", days_before)
    return prepared.join(days, HIERARCHY).where(recent).select(*prepared.columns)


# --- Distinct counts that can be merged --------------------------------------------


def member_bitmaps(prepared: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """The distinct values of some columns as bitmaps, for each place in the hierarchy.

    Bitmaps of several places merge with OR, so exact distinct counts of any
    scope need no lines.  ``columns`` maps a name for each count to its column.
    Values are numbered within parts that a hash makes, those of one place
    next to each other, so that a place fills few bitmaps.  Nulls do not count.
    """
    parts = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).cast("string").alias("value")) for name, c in columns.items()))
    members = prepared.select(*HIERARCHY, F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    members = members.withColumn("part", F.pmod(F.xxhash64("name", "value"), F.lit(parts)))
    home = F.min(F.struct(*HIERARCHY)).over(Window.partitionBy("part", "name", "value"))
    number = F.dense_rank().over(Window.partitionBy("part").orderBy("name", "_home", "value")) - 1
    placed = members.withColumn("_home", home).withColumn("_number", number.cast("long"))
    return placed.groupBy(*HIERARCHY, "name", "part", F.bitmap_bucket_number("_number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_number")).alias("members"))


def count_members(bitmaps: DataFrame, names: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Exact distinct counts from bitmaps, a column for each name."""
    merged = bitmaps.groupBy(*by, "name", "part", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("_n"))
    return merged.groupBy(*by).agg(*(F.sum(F.when(F.col("name") == name, F.col("_n")).otherwise(0)).alias(name) for name in names))


def role_grant_values(users: DataFrame) -> DataFrame:
    """(username, role, level, grant_value) for users of the four scoped roles."""
    scoped = users.where(F.col("role").isin(list(ROLE_SCOPE_COLUMN)))
    return (
        scoped.select("username", "role", _role_level(F.col("role")).alias("level"), F.explode("grants").alias("grant_value"))
        .where(F.col("grant_value").isNotNull())
        .distinct()
    )


def _grants_vs_data(users: DataFrame, prepared: DataFrame, how: str) -> DataFrame:
    from tallyspark.operators.aggregates import hierarchy_values

    present = hierarchy_values(prepared)
    grants = role_grant_values(users)
    cond = (grants["level"] == present["level"]) & (grants["grant_value"] == present["value"])
    return grants.join(present, cond, how).select("username", "role", "grant_value")


def valid_grants(users: DataFrame, prepared: DataFrame) -> DataFrame:
    """Grants whose value still occurs in the user's hierarchy column."""
    return _grants_vs_data(users, prepared, "left_semi")


def stale_grants(users: DataFrame, prepared: DataFrame) -> DataFrame:
    """Grants whose value no longer occurs in the user's hierarchy column."""
    return _grants_vs_data(users, prepared, "left_anti")


def plain_name(name: Column) -> Column:
    """A name without outer white space, in lower case. Inner white space and accents stay."""
    return F.lower(F.btrim(name, F.lit(" \t\r\n")))


def sales_hidden_by_spelling(prepared: DataFrame, users: DataFrame) -> DataFrame:
    """Names in the data that a user has no grant for, but one that differs only in case or outer white space.

    The user does not see these sales.  Lines are summed for each name before
    names are compared with grants.
    """
    sums = [F.sum("lines").alias("lines"), F.sum("kg").alias("kg")]
    places = prepared.groupBy(*HIERARCHY).agg(F.count(F.lit(1)).alias("lines"), F.sum("qty_kg").alias("kg"))
    names = places.select("lines", "kg", F.inline(line_keys(include_all=False))).groupBy("level", "value").agg(*sums)
    names = names.withColumn("plain", plain_name(F.col("value")))
    grants = role_grant_values(users).withColumn("plain", plain_name(F.col("grant_value")))
    alike = names.join(grants, ["level", "plain"]).groupBy("username", "value", "role", "lines", "kg").agg(
        F.min("grant_value").alias("grant_value"), F.bool_or(F.col("grant_value") == F.col("value")).alias("granted"))
    return alike.where(~F.col("granted")).select(
        "username", F.col("value").alias("data_value"), "role", "grant_value", "lines", tonnes_of(F.col("kg")).alias("tonnes"))


# --- Entitlement changes -------------------------------------------------------

START = "start"


def _in_order() -> list[Column]:
    return [F.col("change_id").asc_nulls_first(), *map(F.col, ("changed_at", "action", "display_name", "role", "grants"))]


def change_key(action: Column, username: Column) -> Column:
    """The user that a change is about: adds act on the lower-cased name."""
    return F.when(action == "add", F.lower(username)).otherwise(username)


def judged_changes(entitlements: DataFrame, changes: DataFrame) -> DataFrame:
    """Starting users and changes in order, each change with the ``reason`` it is refused for, null if it applies.

    Whether a change applies depends on those before it only through the
    question whether the user exists.  The last well-formed add or delete
    answers that, whether it was applied or not, so one window over each user's
    changes is enough.  ``user`` names the user that a row is about.
    """
    start = entitlements.select(
        F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(START).alias("action"), "username", "display_name", "role", "grants",
    )
    changed_at = F.col("changed_at") if "changed_at" in changes.columns else F.lit(None)
    queued = changes.select(
        F.col("change_id").cast("bigint").alias("change_id"), changed_at.cast("timestamp").alias("changed_at"),
        F.coalesce("action", F.lit("")).alias("action"), "username", "display_name", "role",
        F.col("grants").cast("array<string>").alias("grants"),
    )
    action, name = F.col("action"), F.col("username")
    blank = (F.coalesce(name, F.lit("")) == "") | (F.coalesce("display_name", F.lit("")) == "")
    wrong_role = ~F.coalesce(F.col("role").isin(ASSIGNABLE_ROLES), F.lit(False))
    protected = F.coalesce(name == PROTECTED_USER, F.lit(False))
    exists_after = (
        F.when((action == START) | ((action == "add") & ~blank & ~wrong_role), F.lit(True))
        .when((action == "delete") & ~protected, F.lit(False))
    )
    earlier = Window.partitionBy("user").orderBy(*_in_order()).rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last(exists_after, ignorenulls=True).over(earlier), F.lit(False))
    on_existing = F.when(~F.col("_exists"), F.lit("unknown user")).when(protected, F.lit("protected user"))
    reason = (
        F.when(action == START, F.lit(None))
        .when(~action.isin("add", "edit", "delete"), F.lit("unknown action"))
        .when(action == "add", F.when(blank, F.lit("blank username or name")).when(wrong_role, F.lit("role not assignable"))
              .when(F.col("_exists"), F.lit("user already exists")))
        .when(action == "edit", F.coalesce(on_existing, F.when(wrong_role, F.lit("role not assignable"))))
        .otherwise(on_existing)
    )
    rows = start.unionByName(queued).withColumn("user", change_key(action, name))
    return rows.withColumn("_exists", exists).withColumn("reason", reason).drop("_exists")


def entitlement_states(judged: DataFrame) -> DataFrame:
    """Every state that a user was in, numbered for each user, and when it began and ended.

    ``current`` tells the states still in force.  Starting states have no
    ``valid_from``, those in force no ``valid_to``.
    """
    in_order = Window.partitionBy("user").orderBy(*_in_order())
    applied = judged.where(F.col("reason").isNull()).withColumns({
        "valid_to": F.lead("changed_at").over(in_order), "current": F.lead(F.lit(False), 1, True).over(in_order),
        "state_no": F.count_if(F.col("action") != "delete").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"),
    })
    grants = F.when((F.col("action") == START) | (F.col("role") != "ADMIN"), F.col("grants"))
    return applied.where(F.col("action") != "delete").select(
        F.col("user").alias("username"), "state_no", "display_name", "role", grants.alias("grants"),
        F.col("changed_at").alias("valid_from"), "valid_to", "current",
    )


def rejected_changes(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "change_id", "action", "username", "display_name", "role", "grants", "reason"
    )


def apply_entitlement_changes(entitlements: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge queued add/edit/delete changes in ``change_id`` order; returns (new table, rejected changes)."""
    judged = judged_changes(entitlements, changes)
    table = entitlement_states(judged).where("current").select("username", "display_name", "role", "grants")
    return table, rejected_changes(judged)
