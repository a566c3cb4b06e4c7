"""Clean, deduplicate and pack a corpus for training.

Each stage takes the documents that the one before it kept, applies one operator of
``vitrine.llm`` to all of them and returns what it keeps. Its result is written before the
next stage reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import ngram_join, packing, quality, toxic_spans
from vitrine.session import lookup_table, materialize, remove_tables, temporary_tables


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with numbers for column names, so none clashes with an operator's, and the number of each name."""
    numbers = {name: f"_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*numbers.values()), numbers


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without toxic passages."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxic_spans.held_out("doc_id"))
    model = toxic_spans.fit_toxicity(docs, labels)
    plain, at = _numbered(docs)
    scored = toxic_spans.score_toxicity(plain, model, plain.columns, at["text"])
    return scored.where(F.col("score") < toxic_spans.TOXIC_SCORE).select(*plain.columns).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like running text."""
    plain, at = _numbered(docs)
    judged = quality.judge_quality(plain, plain.columns, at["lang"], at["text"])
    return judged.where("kept").select(*plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group; rows count by themselves, whatever their ids."""
    plain, at = _numbered(docs)
    # Row numbers depend on how the table is read, so they are written once.
    rows = materialize(plain.withColumn("row", F.monotonically_increasing_id()))
    groups = ngram_join.near_duplicate_groups(rows, "row", at["text"])
    copies = lookup_table(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row")))
    return rows.join(copies, "row", "left_anti").select(*plain.columns).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near duplicates", drop_near_duplicates),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder.

    A stage's table is removed once the next one is written, so only the last stays.
    """
    docs, earlier = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for _, stage in STAGES:
        with temporary_tables(spark) as tables:
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
        remove_tables(spark, earlier)
        earlier = tables.lasting
    return docs
