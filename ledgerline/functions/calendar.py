"""Named periods and reporting windows.

A *period table* has columns ``(period, start_date, end_date)``: inclusive, possibly
overlapping date ranges.  It is a parameter of the metric jobs and is always tiny (a few
dozen rows at most), so joins against it are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PERIOD_SCHEMA = T.StructType([
    T.StructField("period", T.StringType(), False),
    T.StructField("start_date", T.DateType(), False),
    T.StructField("end_date", T.DateType(), False),
])

# Default periods: the three calendar years of history, an April-March fiscal year that
# overlaps two of them, the last half-year, and all history.
DEFAULT_PERIODS = (
    ("cy2022", dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
    ("cy2023", dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    ("cy2024", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    ("fy2024", dt.date(2023, 4, 1), dt.date(2024, 3, 31)),
    ("h2_2024", dt.date(2024, 7, 1), dt.date(2024, 12, 31)),
    ("all", dt.date(1900, 1, 1), dt.date(2999, 12, 31)),
)

# Periods of published figures: calendar years and trailing years up to the end of history.
RELEASE_PERIODS = (
    ("cy2022", dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
    ("cy2023", dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
    ("cy2024", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    ("trailing_12m", dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    ("trailing_24m", dt.date(2023, 1, 1), dt.date(2024, 12, 31)),
    ("trailing_36m", dt.date(2022, 1, 1), dt.date(2024, 12, 31)),
)

# Default as-of date for reports and lifecycle status.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def periods_frame(spark: SparkSession, periods=DEFAULT_PERIODS) -> DataFrame:
    if isinstance(periods, DataFrame):
        return periods
    return spark.createDataFrame(list(periods), PERIOD_SCHEMA)


def _add_months(d: dt.date, months: int) -> dt.date:
    """Month arithmetic that clamps to the last day of a short month."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, min(d.day, day))
        except ValueError:
            continue
    raise ValueError(d)


def reporting_windows(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """The six reporting windows ending at ``as_of`` (inclusive ranges).

    full: all history; t3m/t6m/t12m: the day after as_of minus 3, 6 or 12 months through
    as_of; cy: the calendar year of as_of; fy: the April-March fiscal year containing as_of.
    """
    fy_start_year = as_of.year if as_of.month >= 4 else as_of.year - 1
    return [
        ("full", dt.date(1900, 1, 1), dt.date(2999, 12, 31)),
        ("t3m", _add_months(as_of, -3) + dt.timedelta(days=1), as_of),
        ("t6m", _add_months(as_of, -6) + dt.timedelta(days=1), as_of),
        ("t12m", _add_months(as_of, -12) + dt.timedelta(days=1), as_of),
        ("cy", dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)),
        ("fy", dt.date(fy_start_year, 4, 1), dt.date(fy_start_year + 1, 3, 31)),
    ]


def windows_frame(spark: SparkSession, as_of: dt.date) -> DataFrame:
    rows = reporting_windows(as_of)
    schema = T.StructType([
        T.StructField("time_window", T.StringType(), False),
        T.StructField("window_start", T.DateType(), False),
        T.StructField("window_end", T.DateType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def periods_sql_values(periods=DEFAULT_PERIODS) -> str:
    """The periods as a SQL ``VALUES`` list, for reference SQL over the same parameters."""
    rows = ", ".join(f"('{p}', DATE '{s.isoformat()}', DATE '{e.isoformat()}')" for p, s, e in periods)
    return f"(VALUES {rows}) AS periods(period, start_date, end_date)"


def windows_sql_values(as_of: dt.date) -> str:
    rows = ", ".join(f"('{w}', DATE '{s.isoformat()}', DATE '{e.isoformat()}')" for w, s, e in reporting_windows(as_of))
    return f"(VALUES {rows}) AS windows(time_window, window_start, window_end)"
