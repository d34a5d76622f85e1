"""Column expressions used throughout the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamp pattern of landed readings.
ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clip to [lo, hi] keeping NULL as NULL.

    ``least(greatest(x, lo), hi)`` would turn NULL into ``lo`` because ``greatest``
    skips NULLs, so the bounds are applied with ``when`` instead.
    """
    x = _col(c)
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def sum0(c: Column | str) -> Column:
    """Sum that skips NULLs and is 0 (not NULL) when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else NULL (NaN and infinities become NULL)."""
    x = _col(c)
    return F.when(is_finite(x), x)


def parse_ntz(s: Column | str, fmt: Column | str = ISO_SECONDS) -> Column:
    """Parse a string to TIMESTAMP_NTZ with the given pattern; NULL when it fails.

    ``try_to_timestamp`` rejects impossible dates and junk; the wall-clock value is then
    parsed without any time zone so the session zone never shifts it.
    """
    x = _col(s)
    f = F.lit(fmt) if isinstance(fmt, str) else fmt
    return F.when(F.try_to_timestamp(x, f).isNotNull(), F.to_timestamp_ntz(x, f))


def ntz_epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock value, read as UTC."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys``.  With no keys, ``right`` is a whole-table figure (an
    aggregate without grouping, at most one row): it is fetched and attached to every
    row of ``left`` as literals, so no join is planned."""
    if keys:
        return left.join(right, list(keys), how)
    rows = right.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("a whole-table figure must have at most one row")
    if not rows and how == "inner":
        return left.limit(0).withColumns({f.name: F.lit(None).cast(f.dataType) for f in right.schema.fields})
    values = rows[0].asDict() if rows else {}

    def literal(value):
        # As text, since a datetime literal would pass through the local time zone.
        return F.lit(str(value) if isinstance(value, datetime) else value)

    return left.withColumns({f.name: literal(values.get(f.name)).cast(f.dataType) for f in right.schema.fields})


def stripped(text: Column) -> Column:
    """``text`` without white space around it."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
