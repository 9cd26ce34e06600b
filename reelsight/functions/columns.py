"""Reusable column expressions and small plan fragments.

All of these compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Time text accepted by the warehouse: 'yyyy-MM-dd HH:mm:ss', optionally with a
# fraction of a second that is dropped.  Anything else parses to null.
CLOCK_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_clock_text(text) -> Column:
    """Parse wall-clock text into TIMESTAMP_NTZ, null for anything malformed.

    The pattern check rejects other layouts ('2024/03/01 10:00', 'oops', '')
    that a plain cast would accept or reject inconsistently; ``try_cast`` turns
    impossible dates such as Feb 30 into null instead of failing the job.
    """
    text = _col(text)
    return F.when(text.rlike(CLOCK_TEXT_PATTERN),
                  F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def half_up(value, digits: int) -> Column:
    """Round half up: ``floor(x * 10^d + 0.5) / 10^d``; null stays null."""
    scale = float(10 ** digits)
    return F.floor(_col(value) * scale + 0.5) / scale


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order``, nulls lowest.

    Implemented as ``max(struct(order))`` per key, which aggregates partially
    on the map side, so a key holding a third of all rows is reduced before
    the shuffle instead of landing whole in one task.  Strings compare by code
    point.  Columns outside ``keys`` and ``order`` are dropped.
    """
    value_cols = [c for c in order]
    best = F.max(F.struct(*[F.col(c) for c in value_cols])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    picks = [F.col(k) for k in keys] + [F.col(f"_best.{c}").alias(c) for c in value_cols
                                         if c not in keys]
    return out.select(*picks)


def ranked(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
           limit: int | None = None, name: str = "rank") -> DataFrame:
    """Add a 1-based ``row_number`` per partition; keep ``rank <= limit``.

    With a limit, Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so even a hot partition key ships at most ``limit`` rows per
    input partition.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w).cast("int"))
    if limit is not None:
        out = out.filter(F.col(name) <= limit)
    return out


def top_rows(df: DataFrame, order: Sequence[Column], limit: int, name: str = "rank") -> DataFrame:
    """Global top-k with a rank column.

    ``orderBy().limit()`` becomes a distributed ``TakeOrderedAndProject``;
    the rank window then runs over at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def hour_counts_array(ts) -> Column:
    """Aggregate expression: 24 counts, element h = rows whose time has hour h.

    Twenty-four ``count_if`` aggregates in one hash aggregation: partial on the
    map side, no join against an hours table, and rows with a null time fall
    into no bucket.
    """
    hour = F.hour(_col(ts))
    return F.array(*[F.count_if(hour == h) for h in range(24)])


def dense_hourly_counts(df: DataFrame, keys: Sequence[str], ts: str = "behavior_time") -> DataFrame:
    """Expand per-key 24-hour count arrays into ``(keys, hour, count)`` rows."""
    agg = df.groupBy(*keys).agg(hour_counts_array(ts).alias("_hours"))
    return agg.select(*keys, F.posexplode("_hours").alias("hour", "count")).select(
        *keys, F.col("hour").cast("int").alias("hour"), F.col("count").cast("long").alias("count"))


def ntz_literal(value) -> Column:
    """A wall-clock literal as TIMESTAMP_NTZ, free of any time-zone conversion.

    ``value`` is a naive ``datetime`` or text 'yyyy-MM-dd HH:mm:ss[.ffffff]'.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def format_clock(ts, iso: bool = False, date_only: bool = False) -> Column:
    """Wall-clock text of a TIMESTAMP_NTZ value, with no time-zone conversion.

    'yyyy-MM-dd HH:mm:ss' (fraction dropped), 'yyyy-MM-ddTHH:mm:ss' with
    ``iso``, or 'yyyy-MM-dd' with ``date_only``.  ``date_format`` would pass
    the value through the session time zone and move times that fall in a
    daylight-saving gap; the string cast of a zone-free value does not.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    if date_only:
        return F.substring(text, 1, 10)
    if iso:
        return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    return F.substring(text, 1, 19)
