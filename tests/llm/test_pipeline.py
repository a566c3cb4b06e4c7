"""The corpus pipeline on a small folder with repeated ids, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
from pathlib import Path

import corpus_pipeline
from vitrine.session import ensure_checkpoint_dir

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, kept string, row int"


def corpus(spark, folder: Path, texts: list[tuple[int, str | None]]) -> str:
    rows = [(i, text, "en", "web", len(text or ""), f"score {i}", "yes", i) for i, text in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def prose(rnd: random.Random) -> str:
    words = ["the", "of", "and", "to", "in", *(a + b for a in ("ri", "sto", "lam", "gre") for b in ("ver", "ne", "p", "en"))]
    return " ".join(rnd.choices(words, k=120))


def test_stages_keep_unique_texts_and_all_columns(spark, tmp_path):
    rnd = random.Random(4)
    a, b, c = (prose(rnd) for _ in range(3))
    # Id 2 stands on a copy of the first text and on a text of its own; the last row is there twice.
    folder = corpus(spark, tmp_path, [(1, a), (2, a), (2, b), (3, c), (3, c), (4, None), (5, "")])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    rows = docs.collect()
    assert sorted(r.text for r in rows) == sorted([a, b, c])
    assert all(r.score == f"score {r.doc_id}" and r.kept == "yes" and r.row == r.doc_id for r in rows)


def test_run_packs_what_is_left_and_leaves_one_table(spark, tmp_path):
    rnd = random.Random(5)
    tables = Path(ensure_checkpoint_dir(spark).removeprefix("file:")) / "vitrine-tables"
    before = set(os.listdir(tables)) if tables.exists() else set()
    pieces = corpus_pipeline.run(spark, corpus(spark, tmp_path / "some", [(i, prose(rnd)) for i in range(5)]))
    assert {r.doc_id for r in pieces.collect()} == set(range(5))
    assert len(set(os.listdir(tables)) - before) == 1
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path / "none", [])).count() == 0


def test_texts_stay_in_place_while_copies_are_removed(spark, tmp_path):
    rnd = random.Random(6)
    text = prose(rnd)
    folder = corpus(spark, tmp_path, [(1, text), (2, text), (3, prose(rnd))])
    left = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert left.count() == 2
