"""Tier ids and month strings.

A tier is a generation plus a format ('gen9ou'); a month is 'YYYY-MM' text,
which sorts correctly as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'gen' + digits + rest; either part may be missing.
_TIER_PATTERN = r"gen([0-9]+)(.*)"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier_generation(tier: str | Column) -> Column:
    """Digits after the first 'gen' that is followed by a digit, as bigint; NULL if none."""
    digits = F.regexp_extract(_c(tier), _TIER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).cast("bigint")


def tier_format(tier: str | Column) -> Column:
    """Everything after the generation digits ('ou', 'cup12'); NULL if nothing or no match."""
    rest = F.regexp_extract(_c(tier), _TIER_PATTERN, 2)
    return F.nullif(rest, F.lit(""))


def month_year(month: str | Column) -> Column:
    return F.substring(_c(month), 1, 4).cast("bigint")


def month_number(month: str | Column) -> Column:
    return F.substring(_c(month), 6, 2).cast("bigint")


def month_start(month: str | Column) -> Column:
    """First day of a 'YYYY-MM' month; text of another form raises an error (ANSI)."""
    m = _c(month)
    checked = F.when(
        m.rlike(r"^[0-9]{4}-[0-9]{2}$"), m
    ).otherwise(F.raise_error(F.concat(F.lit("month is not YYYY-MM: "), F.coalesce(m, F.lit("NULL")))))
    return F.to_date(F.concat(checked, F.lit("-01")), "yyyy-MM-dd")


def snapshot_tier_from_url(url: str | Column) -> Column:
    """Tier of a snapshot url BASE/MONTH/chaos/TIER-RATING.json: file name before its last '-'."""
    return F.regexp_extract(_c(url), r"/chaos/([^/]*)-[^/-]*\.json$", 1)


def snapshot_month_from_url(url: str | Column) -> Column:
    """Month of a snapshot url: the path segment before '/chaos/'."""
    return F.regexp_extract(_c(url), r"/([^/]*)/chaos/[^/]*$", 1)
