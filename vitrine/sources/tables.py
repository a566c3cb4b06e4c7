"""Reading the shop tables with their declared schemas.

``ShopTables`` opens each table lazily, as Parquet or as header CSV. Only the columns a job selects
reach the scan (column pruning) and filters on them are pushed into it. A declared column
that is missing, or stored with another type, fails the read; floating NaN becomes NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import materialize
from vitrine.sources.csv_files import read_csv_lenient
from vitrine.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A table lacks a declared column, or stores it with another type."""


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns by name, check their types, and read NaN as NULL."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_path: str, name: str, file_format: str = "parquet") -> DataFrame:
    """One raw table, with its declared columns only.

    ``csv`` reads the header CSV file or folder ``<name>.csv``; values that do not parse are NULL.
    """
    if file_format == "csv":
        return conform(read_csv_lenient(spark, f"{base_path.rstrip('/')}/{name}.csv", SCHEMAS[name]), SCHEMAS[name], name)
    return conform(spark.read.parquet(table_path(base_path, name)), SCHEMAS[name], name)


@dataclass
class ShopTables:
    """The shop's raw tables under one folder, opened on first use."""

    spark: SparkSession
    base_path: str
    file_format: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_path, name, self.file_format)
        return self._cache[name]

    def load(self, names: tuple[str, ...]) -> None:
        """Copy some tables to the checkpoint folder, so that each file is parsed once."""
        for name in names:
            self._cache[name] = materialize(self.table(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @property
    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES
