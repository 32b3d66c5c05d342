"""Surrogate keys: MD5 over the text form of natural key parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stand-in text for a NULL part, so that NULL and '' hash differently.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def timestamp_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def _as_text(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts use a stand-in."""
    texts = [F.coalesce(_as_text(p), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def scd_id(key: Column | str, valid_from: Column | str) -> Column:
    """Version id of a type-2 row: MD5 of ``key|yyyy-MM-dd HH:mm:ss``."""
    vf = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat_ws("|", _as_text(key), timestamp_text(vf)))


def _converted(df: DataFrame, columns: Sequence[str], from_type: str, convert) -> DataFrame:
    types = dict(df.dtypes)
    found = {c: convert(F.col(c)) for c in columns if types.get(c) == from_type}
    return df.withColumns(found) if found else df


def packed_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with those of the hexadecimal ``columns`` that it has as bytes, half as long to shuffle and compare."""
    return _converted(df, columns, "string", F.unhex)


def unpacked_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The reverse of :func:`packed_keys`: lower-case hexadecimal text."""
    return _converted(df, columns, "binary", lambda c: F.lower(F.hex(c)))
