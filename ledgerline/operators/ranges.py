"""Range-style joins Spark has no single operator for.

* ``by_period``: facts against a small table of named, possibly overlapping date ranges.
  Facts are first reduced to one row per day (and grouping key), so the non-equi join
  runs on a bounded daily table against a broadcast period list.
* ``PeriodBits``: one bit per period instead of one row per period, for distinct counts.
  Rows get the bits of the periods they fall into, keys combine theirs with ``bit_or``, and
  the bits are counted, so no row ever meets the period list in a join.
* ``asof_backward``: attach to each event the latest history row of its key on or before
  the event date.  Expressed as a keyed equi-join plus a range residual on intervals built
  with ``lead``, so it shuffles on the key only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_period(daily: DataFrame, date_col: str, periods: DataFrame,
              period_cols: Sequence[str] = ("period", "start_date", "end_date")) -> DataFrame:
    """Join daily rows to every period containing their date (inclusive bounds).

    The period table is a bounded parameter (tens of rows), so it is broadcast.
    """
    name, start, end = period_cols
    p = F.broadcast(periods)
    return daily.join(p, (F.col(date_col) >= p[start]) & (F.col(date_col) <= p[end]), "inner")


class PeriodBits:
    """Bit masks over a list of periods, in as many 63-bit words as it needs.

    The list is a parameter (tens of rows), so it is read to build the expressions.
    """

    def __init__(self, periods: DataFrame):
        self.periods = [tuple(r) for r in periods.select("period", "start_date", "end_date").collect()]

    def mask(self, name: str, holds: Callable[[Column, Column], Column]) -> list[Column]:
        """Words ``name_0``, ... with the bits of all periods for which ``holds(start, end)``."""
        bits = [F.when(holds(F.lit(start), F.lit(end)), F.lit(1 << i % 63)).otherwise(F.lit(0)) for i, (_, start, end) in enumerate(self.periods)]
        words = [bits[i:i + 63] for i in range(0, len(bits), 63)]
        return [sum(word[1:], word[0]).cast("long").alias(f"{name}_{w}") for w, word in enumerate(words)]

    def names(self, name: str) -> list[str]:
        return [f"{name}_{w}" for w in range(-(-len(self.periods) // 63))]

    def combined(self, name: str) -> list[Column]:
        """Aggregates that combine the words of many rows."""
        return [F.coalesce(F.bit_or(c), F.lit(0)).alias(c) for c in self.names(name)]

    def has(self, name: str, period: int) -> Column:
        return F.col(f"{name}_{period // 63}").bitwiseAND(F.lit(1 << period % 63)) != 0


def fill_periods(per_period: DataFrame, periods: DataFrame, bases: Sequence[str],
                 value_col: str = "value", zero=0) -> DataFrame:
    """Every (period, basis) pair, with ``zero`` where a period had no rows."""
    spark = per_period.sparkSession
    grid = periods.select("period").crossJoin(
        F.broadcast(spark.createDataFrame([(b,) for b in bases], "basis string")))
    return (grid.join(per_period, ["period", "basis"], "left")
            .withColumn(value_col, F.coalesce(F.col(value_col), F.lit(zero).cast(per_period.schema[value_col].dataType))))


def asof_backward(events: DataFrame, history: DataFrame, keys: Sequence[str], event_date: str, history_date: str,
                  how: str = "inner", bucket_months: bool = False) -> DataFrame:
    """As-of join: each event row gets the latest history row with ``history_date <=
    event_date`` for the same keys (``how="left"`` keeps events with none, as nulls).

    History rows become ``[history_date, next history_date)`` intervals, then an equi-join
    on the keys with a range residual picks exactly one interval per event.  With
    ``bucket_months`` each interval is also split by calendar month and the month joins as
    part of the key, so a key with a long event history (one hot SKU) spreads over many
    join partitions instead of one.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(history_date)
    intervals = history.withColumn("_valid_to", F.lead(history_date).over(w))
    ev = events
    join_keys = list(keys)
    if bucket_months:
        horizon = events.agg(F.max(event_date).alias("_horizon"))
        last = F.coalesce(F.date_sub("_valid_to", 1), F.col("_horizon"))
        intervals = (intervals.crossJoin(F.broadcast(horizon))
                     .withColumn("_month", F.explode(F.sequence(
                         F.trunc(history_date, "month"),
                         F.greatest(F.trunc(history_date, "month"), F.trunc(last, "month")),
                         F.expr("INTERVAL 1 MONTH"))))
                     .drop("_horizon"))
        ev = events.withColumn("_month", F.trunc(event_date, "month"))
        join_keys.append("_month")
    cond = [ev[k] == intervals[k] for k in join_keys]
    cond.append(intervals[history_date] <= ev[event_date])
    cond.append(intervals["_valid_to"].isNull() | (intervals["_valid_to"] > ev[event_date]))
    joined = ev.join(intervals, cond, how)
    out = joined.drop(*[intervals[k] for k in join_keys]).drop("_valid_to")
    return out.drop("_month") if bucket_months else out
