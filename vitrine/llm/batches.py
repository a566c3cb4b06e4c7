"""Run a Python function over the texts of a table, one Arrow batch after another."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


LONGEST_KEY = 256


class Memo(dict):
    """A dictionary that computes missing values and starts afresh when it is full.

    Word frequencies are so uneven that a bounded table answers most lookups. The limit
    bounds memory only; a value that was dropped is computed again. Long keys, such as whole
    texts without a space, are never kept.
    """

    def __init__(self, compute: Callable, limit: int = 1 << 20):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) > LONGEST_KEY:
            return value
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def map_texts(docs: DataFrame, text_col: str, keep: list[str], added: str,
              start: Callable[[], Callable[[list[str]], list[list]]]) -> DataFrame:
    """Return the ``keep`` columns with the ``added`` ones, computed from each text.

    ``added`` is a DDL schema. ``start`` runs once per task and returns the function that
    turns a list of texts into one list per added column. A NULL text counts as empty. A
    kept column that has the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.fieldNames()}
    source = docs.select(*(c for c in keep if c.lower() not in taken), F.col(text_col).alias("_text_"))
    schema = StructType(source.schema.fields[:-1] + new.fields)
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            columns = work([text or "" for text in batch.column(batch.num_columns - 1).to_pylist()])
            arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=schema.fieldNames())

    return source.mapInArrow(run, schema)
