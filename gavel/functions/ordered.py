"""Scans in a global order without funnelling rows through one task.

A global ``row_number()`` or running maximum over an unpartitioned window
runs in a single task. Here the rows are range-partitioned on the order key
(balanced by sampling, so a hot key range does not land in one task), each
range is numbered or scanned on its own, and a tiny per-range summary (one row
per range) supplies the prefix that links the ranges together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import materialize


def in_ranges(df: DataFrame, order_cols: list[str], partitions: int | None = None,
              range_col: str = "_range") -> DataFrame:
    """Cut rows into even ranges of the order key, numbered in ``range_col``, and store them."""
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The range id is fixed by materialising once, so every later read sees
    # the same ranges even if adaptive execution coalesces partitions.
    return materialize(df.repartitionByRange(n, *order_cols)
                       .withColumn(range_col, F.spark_partition_id()))


def number_in_order(df: DataFrame, order_cols: list[str], id_col: str, after: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = after + 1, after + 2, ... in the order of ``order_cols``.

    The order key must be unique. Ids do not depend on how the input is
    partitioned or ordered.
    """
    ranged = in_ranges(df, order_cols, partitions)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    prefix = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_range").orderBy(*order_cols)
    # One offset row per range: a proven, tiny broadcast.
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (F.lit(after) + F.col("_off") + F.row_number().over(within))
                        .cast("bigint"))
            .drop("_range", "_off"))


def running_max_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows strictly earlier in order."""
    ranged = in_ranges(df, order_cols, partitions)
    tops = ranged.groupBy("_range").agg(F.max(value_col).alias("_top"))
    prefix = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_range", F.max("_top").over(prefix).alias("_carry"))
    within = (Window.partitionBy("_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(carried), "_range")
            .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(within)))
            .drop("_range", "_carry"))


def with_previous(df: DataFrame, key_col: str, order_cols: list[str], value_cols: list[str],
                  out_col: str = "_prev", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``, a struct of ``value_cols`` of the row before within the same key (NULL for the first).

    A key with many rows spans several ranges, each of which hands its last
    row on to the next. ``key_col`` is never NULL, and key and order columns
    together are unique.
    """
    ranged = in_ranges(df, [key_col, *order_cols], partitions)
    value = F.struct(*value_cols)
    lasts = ranged.groupBy("_range").agg(F.max(F.struct(key_col, *order_cols, value.alias("_value"))).alias("_last"))
    handed = lasts.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_handed"))
    within = Window.partitionBy("_range", key_col).orderBy(*order_cols)
    # One row per range: a proven, tiny broadcast.
    return (ranged.join(F.broadcast(handed), "_range")
            .withColumn(out_col, F.coalesce(F.lag(value).over(within), F.when(
                F.col(f"_handed.{key_col}") == F.col(key_col), F.col("_handed._value"))))
            .drop("_range", "_handed"))


def running_within(df: DataFrame, key_col: str, order_cols: list[str], sums: dict[str, str], tops: dict[str, str],
                   upcoming: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Follow each key's rows in order: totals so far, maxima so far, and values of the next row.

    ``sums``, ``tops`` and ``upcoming`` map new columns to the columns that they
    follow; the row itself counts in sums and maxima, and the last row of a
    key has NULL in ``upcoming``. A key with many rows spans several ranges;
    each gets what the ranges before it add up to. ``key_col`` is never NULL,
    and key and order columns together are unique.
    """
    ranged = in_ranges(df, [key_col, *order_cols], partitions)
    folds = {**{out: (F.sum, c) for out, c in sums.items()}, **{out: (F.max, c) for out, c in tops.items()}}
    following = F.struct(*(F.col(c).alias(out) for out, c in upcoming.items()))
    parts = ranged.groupBy("_range", key_col).agg(
        *(fold(c).alias(out) for out, (fold, c) in folds.items()),
        F.min(F.struct(*order_cols, following.alias("_value"))).alias("_first"))
    edges = parts.groupBy("_range").agg(F.max_by(F.struct(key_col, *folds), key_col).alias("_last"),
                                        F.min_by(F.struct(key_col, "_first._value"), key_col).alias("_first"))
    so_far = Window.partitionBy(f"_last.{key_col}").orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    summed = edges.select("_range", "_first", F.struct(
        F.col(f"_last.{key_col}").alias(key_col),
        *(fold(f"_last.{out}").over(so_far).alias(out) for out, (fold, _) in folds.items())).alias("_last"))
    by_range = Window.orderBy("_range")
    handed = summed.select("_range", F.lag("_last").over(by_range).alias("_before"), F.lead("_first").over(by_range).alias("_after"))

    in_key = Window.partitionBy("_range", key_col).orderBy(*order_cols)
    until_here = in_key.rowsBetween(Window.unboundedPreceding, 0)

    def carried(out: str):
        return F.when(F.col(f"_before.{key_col}") == F.col(key_col), F.col(f"_before.{out}"))

    # One row per range: a proven, tiny broadcast.
    return (ranged.join(F.broadcast(handed), "_range").select(
        *df.columns,
        *((F.sum(c).over(until_here) + F.coalesce(carried(out), F.lit(0))).alias(out) for out, c in sums.items()),
        *(F.greatest(F.max(c).over(until_here), carried(out)).alias(out) for out, c in tops.items()),
        # A struct tells a next row that holds NULL from no next row.
        F.coalesce(F.lead(following).over(in_key), F.when(
            F.col(f"_after.{key_col}") == F.col(key_col), F.col("_after._value"))).alias("_next"))
        .select("*", *(F.col(f"_next.{out}").alias(out) for out in upcoming)).drop("_next"))


def first_after(queries: DataFrame, at_col: str, events: DataFrame, event_col: str,
                out_col: str) -> DataFrame:
    """Add ``out_col`` = the earliest event time strictly after ``at_col``, or NULL.

    Events are bucketed by UTC day. Within a query's own day the candidates
    come from an equi-join on the day; beyond it, from a scan over the
    distinct days, whose number is bounded by the calendar, not by the data.
    """
    times = events.select(F.col(event_col).alias("_e")).where(F.col("_e").isNotNull()).distinct()
    times = times.withColumn("_day", F.to_date("_e"))
    qs = queries.select(F.col(at_col).alias("_q")).where(F.col("_q").isNotNull()).distinct()
    qs = qs.withColumn("_day", F.to_date("_q"))

    same_day = (qs.join(times, "_day").where(F.col("_e") > F.col("_q"))
                .groupBy("_q").agg(F.min("_e").alias("_same")))

    event_days = times.groupBy("_day").agg(F.min("_e").alias("_first"))
    query_days = qs.select("_day").distinct().withColumn("_first", F.lit(None).cast("timestamp"))
    later = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_day = (query_days.unionByName(event_days)
                .groupBy("_day").agg(F.min("_first").alias("_first"))
                .select("_day", F.min("_first").over(later).alias("_later")))

    answers = (qs.join(same_day, "_q", "left").join(next_day, "_day", "left")
               .select(F.col("_q"), F.least("_same", "_later").alias(out_col)))
    return queries.join(answers, queries[at_col] == answers["_q"], "left").drop("_q")


def time_slots(rows: DataFrame, key_col: str, time_cols: list[str], rows_a_slot: int,
               least: int = 1) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Cut the time that ``rows`` span into slots, the more the more rows a key has.

    For joins of intervals with instants on key and slot. Returns the slot
    ``width`` of each key, and a function that gives the slot of a time (a
    number, like those in ``time_cols``) in rows that have been joined to it.
    A later time never has an earlier slot, and times outside the span fall
    into its first and last slot. Keys without a width have ``least`` slots, so
    a join to the few keys that are ``busy``, with more slots, is enough.
    """
    times = [F.col(c) for c in time_cols]
    first, last = rows.agg(F.min(F.least(*times) if len(times) > 1 else times[0]),
                           F.max(F.greatest(*times) if len(times) > 1 else times[0])).first()
    first, last = first or 0, last or 0
    span = last - first + 1
    slots = F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(rows_a_slot)), F.lit(least))
    widths = rows.groupBy(key_col).agg((F.lit(span) / slots).alias("width"), (slots > least).alias("busy"))

    def slot(at: Column) -> Column:
        within = F.least(F.greatest(at, F.lit(first)), F.lit(last)) - F.lit(first)
        return F.floor(within / F.coalesce("width", F.lit(span / least)))

    return widths, slot


def running_sum_before(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows strictly earlier in order (0 first)."""
    ranged = in_ranges(df, order_cols, partitions)
    totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_tot"))
    prefix = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_range", F.coalesce(F.sum("_tot").over(prefix), F.lit(0)).alias("_carry"))
    within = (Window.partitionBy("_range").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(carried), "_range")
            .withColumn(out_col, F.col("_carry") + F.coalesce(F.sum(value_col).over(within), F.lit(0)))
            .drop("_range", "_carry"))
