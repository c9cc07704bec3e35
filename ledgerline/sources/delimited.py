"""Typed bulk load of tab-separated extracts in the text format of database bulk copies.

Format: one header line naming the columns, then one line per row; fields separated by
a tab; ``\\N`` is null; a backslash escapes a tab (``\\t``), newline (``\\n``), carriage
return (``\\r``) or itself (``\\\\``).  Text is otherwise kept byte for byte: no trimming,
no case change, and empty text stays empty.

A file loads in full or not at all.  Validation and loading are both DataFrame jobs over
the file's lines (split, unescape, ``try_cast``); only the header line is read on the
driver.  Columns the file lacks are loaded as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    T.StructField("loaded", T.BooleanType()),
])


def escape_field(c: F.Column) -> F.Column:
    """Encode one text value for the format (the inverse of ``unescape_field``)."""
    e = F.regexp_replace(c, r"\\", r"\\\\")
    e = F.regexp_replace(e, "\t", r"\\t")
    e = F.regexp_replace(e, "\n", r"\\n")
    return F.regexp_replace(e, "\r", r"\\r")


def unescape_field(c: F.Column) -> F.Column:
    """Decode one field: escaped backslashes part it, and the pieces hold the other escapes."""
    def piece(p: F.Column) -> F.Column:
        for mark, char in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            p = F.replace(p, F.lit(mark), F.lit(char))
        return p

    return F.array_join(F.transform(F.split(c, r"\\\\", -1), piece), "\\")


def without_headers(text: DataFrame, header: str) -> DataFrame:
    """Drop one header per file; further lines with the same text are data."""
    same = F.col("value") == F.lit(header)
    more = text.where(same).groupBy(F.col("_metadata.file_path")).count().select(F.explode(F.expr("array_repeat(1, cast(count - 1 as int))")))
    return text.where(~same).unionByName(more.select(F.lit(header).alias("value")))


def encode_lines(df: DataFrame) -> DataFrame:
    """One ``value`` text line per row in the format (header not included)."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        text = c.cast("string")
        if isinstance(f.dataType, T.StringType):
            text = escape_field(c)
        fields.append(F.coalesce(text, F.lit(NULL_MARK)))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def _typed(raw: F.Column, dtype: T.DataType) -> tuple[F.Column, F.Column]:
    """(parsed value, parse failed) for one raw field."""
    is_null = raw == F.lit(NULL_MARK)
    if isinstance(dtype, T.StringType):
        return F.when(is_null, F.lit(None)).otherwise(unescape_field(raw)), F.lit(False)
    parsed = raw.try_cast(dtype)
    value = F.when(is_null, F.lit(None).cast(dtype)).otherwise(parsed)
    return value, (~is_null) & parsed.isNull()


def parse_extract(lines: DataFrame, header: list[str], schema: T.StructType) -> DataFrame:
    """Typed rows plus a ``_bad`` flag (wrong field count or an unparseable field)."""
    fields = F.split(F.col("value"), "\t", -1)
    cols, bad = [], (F.size(fields) != len(header))
    for f in schema.fields:
        if f.name in header:
            raw = F.get(fields, F.lit(header.index(f.name)))
            value, failed = _typed(raw, f.dataType)
            bad = bad | F.coalesce(failed, F.lit(True))
        else:
            value = F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return lines.select(*cols, bad.alias("_bad"))


def load_delimited(spark: SparkSession, files: dict[str, str], schemas: dict[str, T.StructType],
                   out_path: str) -> DataFrame:
    """Load each table's extract into Parquet below ``out_path`` if every row parses.

    Returns one report row per file: rows read, loaded and rejected, and whether it loaded.
    A file with any unparseable field or wrong field count is rejected whole.
    """
    report = []
    for table, path in files.items():
        text = spark.read.text(path)
        first = text.first()
        if first is None:
            report.append((table, 0, 0, 0, True))
            continue
        header_line = first["value"]
        header = header_line.split("\t")
        lines = without_headers(text, header_line)
        parsed = parse_extract(lines, header, schemas[table])
        stats = parsed.agg(F.count("*").alias("n"), F.count_if("_bad").alias("bad")).first()
        n, bad = stats["n"], stats["bad"]
        if bad == 0:
            parsed.drop("_bad").write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{table}")
            report.append((table, n, n, 0, True))
        else:
            report.append((table, n, 0, n, False))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a table as extract files, each part file starting with the header line.

    The encoded line is the single column of a text table whose column name is the header,
    written with the CSV writer (which repeats the header in every part file) using a
    separator that cannot occur in a line and no quoting or trimming.
    """
    header = "\t".join(df.columns)
    (encode_lines(df).toDF(header).write.mode("overwrite")
     .option("header", True).option("sep", "\u0002").option("quote", "\u0000").option("escape", "\u0000")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").csv(path))
