"""Row filters: role scope, cascading selections, date windows, categories.

Filters on the prepared columns are plain predicates, so Catalyst merges them
into one conjunction and pushes what it can to the Parquet scan of a
materialised prepared table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.schema import ADMIN_ROLES, FACETS, ROLE_FACETS, ROLE_SCOPE_COLUMN, UNKNOWN

# Columns that preparation leaves as they are apart from filling nulls with
# 'Unknown', so a selection on them can be applied to the raw lines.
RAW_SELECTABLE = ("rgm", "dsm", "asm", "so", "customer_class")


class AccessError(PermissionError):
    """A role asked for a filter or view it is not offered."""


def scope_single(df: DataFrame, role: str, value: str | None) -> DataFrame:
    """Row scope for RGM and SO users: the role's column equals one value."""
    column = ROLE_SCOPE_COLUMN[role]
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def scope_multi(df: DataFrame, role: str, values: Sequence[str] | None) -> DataFrame:
    """Row scope for DSM and ASM users: the role's column is in the grant list.

    An empty or null list gives no rows (unlike an empty cascade selection).
    """
    column = ROLE_SCOPE_COLUMN[role]
    granted = [v for v in (values or []) if v is not None]
    if not granted:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(granted))


def scope_for_role(df: DataFrame, role: str | None, grants: Sequence[str] | str | None) -> DataFrame:
    """Row scope of one user.  Admins see everything; unknown roles see nothing."""
    if role in ADMIN_ROLES:
        return df
    if role not in ROLE_SCOPE_COLUMN:
        return df.where(F.lit(False))
    if isinstance(grants, str):
        grants = [grants]
    return scope_multi(df, role, grants)


def cascade_filter(
    df: DataFrame, selections: Mapping[str, Iterable[str] | None], role: str | None = None
) -> DataFrame:
    """AND the non-empty IN-list selections over the cascading facets.

    An empty or missing selection means no filter.  When a role is given, a
    selection on a facet the role is not offered raises ``AccessError``.
    """
    condition = None
    for facet in FACETS:
        chosen = [v for v in (selections.get(facet) or []) if v is not None]
        if not chosen:
            continue
        if role is not None and facet not in ROLE_FACETS.get(role, ["so", "jc_period"]):
            raise AccessError(f"role {role!r} cannot filter on {facet}")
        term = F.col(facet).isin(chosen)
        condition = term if condition is None else condition & term
    return df if condition is None else df.where(condition)


def filter_date_range(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Keep lines dated from ``start`` to ``end``, both inclusive.

    Against a snapshot partitioned by ``inv_month`` the month bounds are
    filtered too, so whole partitions are skipped.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("inv_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("inv_date") <= F.lit(end))
    if "inv_month" in df.columns:
        if start is not None:
            cond = cond & (F.col("inv_month") >= F.lit(start.strftime("%Y-%m")))
        if end is not None:
            cond = cond & (F.col("inv_month") <= F.lit(end.strftime("%Y-%m")))
    return df.where(cond)


def filter_categories(df: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Restrict to chosen product categories; None means all, empty means none."""
    if categories is None:
        return df
    chosen = [c for c in categories if c is not None]
    if not chosen:
        return df.where(F.lit(False))
    return df.where(F.col("product_category").isin(chosen))


def raw_selection(column: str, values: Sequence[str]) -> Column:
    """Predicate on a raw column equal to ``column IN values`` after preparation.

    Preparation only fills nulls with 'Unknown' in these columns, so the
    prepared value is in ``values`` exactly when the raw value is, or the raw
    value is null and 'Unknown' was chosen.  Unlike the prepared-side filter,
    this predicate reaches the Parquet scan.
    """
    if column not in RAW_SELECTABLE:
        raise ValueError(f"{column} is changed by preparation; select on the prepared column")
    chosen = [v for v in values if v is not None]
    cond = F.col(column).isin(chosen) if chosen else F.lit(False)
    if UNKNOWN in chosen:
        cond = cond | F.col(column).isNull()
    return cond
