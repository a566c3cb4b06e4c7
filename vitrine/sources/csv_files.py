"""Header CSV folders that read back as they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One quoting rule for both ways: white space and line breaks stay, quotes are doubled, an
# empty field is NULL and a quoted empty one is an empty text.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
               "timestampFormat": "yyyy-MM-dd HH:mm:ss"}

# Stands for a quoted empty field while reading, which the parser would take for NULL.
_EMPTY = "\u0001"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Header CSV folder with ISO dates, replacing an earlier write."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value of the CSV files holds a line break.

    Quotes come in pairs within a record. A line with an odd number of them is part of a record
    that goes on in the next line.
    """
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV folder with every column as text.

    Files are split among many tasks unless a value holds a line break; those files are read
    by one task each.
    """
    multi_line = "true" if has_line_breaks(spark, path) else "false"
    raw = spark.read.options(**CSV_OPTIONS, multiLine=multi_line, mode="PERMISSIVE", emptyValue=_EMPTY).csv(path)
    return raw.select(*(F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns))


def read_csv_lenient(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder, binding columns by header name and casting to ``schema``.

    Dates must be ``yyyy-MM-dd``; any other text becomes NULL instead of failing, and so
    does a number that does not parse. Empty fields read as NULL.
    """
    raw = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
