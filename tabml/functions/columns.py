"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and run on the executors without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes that pass through the country rule unchanged.
COUNTRY_KEPT = ["GB", "US", "IN", "UNKNOWN"]
# Country codes that the country rule maps to EUROPE.
COUNTRY_EUROPE = [
    "BE", "BG", "CZ", "DK", "DE", "EE", "IE", "EL", "ES", "FR", "HR", "IT", "CY",
    "LV", "LT", "LU", "HU", "MT", "NL", "AT", "PL", "PT", "RO", "SI", "SK", "FI",
    "SE", "CH", "IS", "NO", "LI", "EU",
]
COUNTRY_GROUPS = {"EUROPE": COUNTRY_EUROPE}
COUNTRY_DEFAULT = "OTHER"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_categories(c, keep=None, groups=None, default=COUNTRY_DEFAULT) -> Column:
    """Map a string column by an exact, case-sensitive rule.

    Values in ``keep`` pass unchanged, values listed under a group name become
    that name, and everything else, NULL included, becomes ``default``.
    """
    keep = COUNTRY_KEPT if keep is None else keep
    groups = COUNTRY_GROUPS if groups is None else groups
    c = _col(c)
    expr = F.when(c.isin(list(keep)), c)
    for name, members in groups.items():
        expr = expr.when(c.isin(list(members)), F.lit(name))
    return expr.otherwise(F.lit(default))


def country_group(c="country") -> Column:
    """The fixed country rule: GB, US, IN, UNKNOWN; European codes; else OTHER."""
    return group_categories(c)


def _sql_quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def grouping_sql_body(arg: str, keep=None, groups=None, default=COUNTRY_DEFAULT) -> str:
    """The CASE expression of a grouping rule, as SQL text over argument ``arg``."""
    keep = COUNTRY_KEPT if keep is None else keep
    groups = COUNTRY_GROUPS if groups is None else groups
    parts = [f"WHEN {arg} IN ({', '.join(_sql_quote(v) for v in keep)}) THEN {arg}"]
    for name, members in groups.items():
        parts.append(f"WHEN {arg} IN ({', '.join(_sql_quote(v) for v in members)}) "
                     f"THEN {_sql_quote(name)}")
    return "CASE " + " ".join(parts) + f" ELSE {_sql_quote(default)} END"


def register_grouping(spark, name: str = "country_group", keep=None, groups=None,
                      default=COUNTRY_DEFAULT) -> str:
    """Register a grouping rule as a SQL function usable by name in queries.

    It is a SQL-bodied temporary function, so Catalyst inlines it as a native
    CASE expression: no Python worker runs per row.
    """
    body = grouping_sql_body("value", keep, groups, default)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) "
              f"RETURNS STRING RETURN {body}")
    return name


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def zero_if_null(c) -> Column:
    """NULL becomes 0; every other value, NaN included, passes unchanged."""
    return F.coalesce(_col(c), F.lit(0))


def label_at_least(c, threshold=1) -> Column:
    """1 when the value is at least ``threshold``, else 0; NULL gives 0."""
    return F.when(_col(c) >= threshold, F.lit(1)).otherwise(F.lit(0))


def label_inactive(c, threshold=0) -> Column:
    """0 when the value exceeds ``threshold``, else 1; NULL gives 1."""
    return F.when(_col(c) > threshold, F.lit(0)).otherwise(F.lit(1))


def keyed_unit(key, seed=42) -> Column:
    """A repeatable number in [0, 1) from a key: the first 8 hex digits of
    md5('<seed>:<key>') read as an integer and divided by 2^32.

    The value depends on the key alone, not on partitioning, order or run.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def row_unit(cols, seed=42) -> Column:
    """A repeatable number in [0, 1) from the values of several columns.

    Uses the native 64-bit xxHash, so identical rows always fall together and the
    value does not depend on partitioning or order.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def month_start(date_col) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(date_col), "month")


def sale_day(text_col) -> Column:
    """The sale day of a YYYYMMDDT000000 text."""
    return F.to_date(F.substring(_col(text_col), 1, 8), "yyyyMMdd")
