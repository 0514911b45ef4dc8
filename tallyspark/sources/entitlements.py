"""User entitlements: one row per user with a role and a list of granted values."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value.

    The parser ignores what follows a value, so the text is also parsed inside
    a list, which must then have one item, and inside an object.  Text after
    the value breaks one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.coalesce((F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & held.isNotNull(), F.lit(False))


def parse_grants(filter_value: Column) -> Column:
    """Parse the JSON grant text into ``array<string>``.

    A JSON string becomes a one-item list; an array keeps its string items in
    order, nulls dropped; JSON null, a null column or invalid JSON give null.
    An empty array stays empty.  Values are never trimmed or case-folded.
    """
    v = F.when(is_json(filter_value), F.try_parse_json(filter_value))
    kind = F.schema_of_variant(v)
    items = F.try_variant_get(v, "$", "array<variant>")
    strings = F.transform(
        F.filter(items, lambda x: F.schema_of_variant(x) == F.lit("STRING")),
        lambda x: F.variant_get(x, "$", "string"),
    )
    return (
        F.when(kind == F.lit("STRING"), F.array(F.try_variant_get(v, "$", "string")))
        .when(kind.startswith("ARRAY"), strings)
    )


def load_entitlements(user_accounts: DataFrame) -> DataFrame:
    """Flatten stored accounts to (username, display_name, role, grants)."""
    return user_accounts.select(
        "username", "display_name", "role", parse_grants(F.col("filter_value")).alias("grants")
    )


def invalid_grant_rows(user_accounts: DataFrame) -> DataFrame:
    """Accounts whose grant text is present but not valid JSON."""
    return user_accounts.where(F.col("filter_value").isNotNull() & ~is_json(F.col("filter_value")))
