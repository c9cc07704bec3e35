"""Table folders in any file system Spark can reach: look, mark and swap by rename.

A rename moves no rows, so a finished table replaces the old one in an instant, whatever
its size, and a reader never sees half of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def mark(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``."""
    fs, p = _located(spark, path)
    fs.create(p, True).close()


def move(spark: SparkSession, source: str, dest: str) -> None:
    """Rename ``source`` to ``dest``, which must not exist yet."""
    fs, src = _located(spark, source)
    _, dst = _located(spark, dest)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {dest}")


def swap_in(spark: SparkSession, moves: Sequence[tuple[str, str]], replaced: str) -> None:
    """Put every (new folder, table folder) of ``moves`` in place, or none of them.

    Tables that are replaced move below the folder ``replaced``.  They stay there, as the
    way back, until whoever owns the target removes them.  If a rename fails, those done
    before it are undone in reverse order and the error is raised.
    """
    done = []
    try:
        for new, table in moves:
            if exists(spark, table):
                kept = f"{replaced}/{table.rstrip('/').rsplit('/', 1)[-1]}"
                move(spark, table, kept)
                done.append((table, kept))
            move(spark, new, table)
            done.append((new, table))
    except Exception:
        for source, dest in reversed(done):
            move(spark, dest, source)
        raise


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p = _located(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
