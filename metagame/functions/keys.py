"""Surrogate keys: lower-case hex MD5 over columns joined by '-'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in hashed for a NULL part, so that NULL and '' give different keys.
# It must stay byte-identical for keys to match those of existing warehouses.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the columns as text, NULL replaced by a marker, joined by '-'.

    Bigints hash as their decimal digits. Column order matters, and values
    that contain '-' can collide ('a-b','c' and 'a','b-c'), as in the
    warehouses this key scheme comes from.
    """
    parts = [
        F.coalesce(
            (F.col(c) if isinstance(c, str) else c).cast("string"),
            F.lit(NULL_KEY_PART),
        )
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
