"""Tables laid out in hash buckets, so that groupings and joins on the bucket columns need no shuffle.

A bucketed table is a plain folder of Parquet files, one per bucket.  Spark only uses the
layout of tables it knows by name, so reading one registers it for the session; its files
stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, path: str, columns: Sequence[str], buckets: int, dealt: bool = False) -> None:
    """Write ``df`` to the new folder ``path`` in ``buckets`` files by the hash of ``columns``.

    Choose ``buckets`` so that one of them fits an executor core's share of memory.  Say
    ``dealt`` if the rows come from ``repartition(buckets, *columns)`` and still lie that way.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    ((df if dealt else df.repartition(buckets, *columns)).write.format("parquet").bucketBy(buckets, *columns).sortBy(*columns)
     .option("path", path).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")  # an external table: only its name goes


def read_bucketed(spark: SparkSession, path: str, columns: Sequence[str], buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` wrote to ``path`` with the same columns and buckets."""
    name = f"bucketed_{uuid.uuid4().hex}"
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet CLUSTERED BY ({', '.join(columns)}) SORTED BY ({', '.join(columns)}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
