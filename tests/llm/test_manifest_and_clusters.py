"""The Merkle manifest and the centroid clustering against plain calculations on small rows."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm import centroids, manifest

RND = random.Random(5)
COLUMNS = ["id", "source", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root above some digests, and for each of them the digests beside its way up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for way, i in zip(ways, at):
            way += [d for k, d in enumerate(runs[i // 16]) if k != i % 16]
        at, nodes = [i // 16 for i in at], [sha("".join(run)) for run in runs]
    return nodes[0], ways


def test_proofs_equal_those_of_a_plain_tree(spark):
    # One large source, some of one or a few rows, none at all, an id that repeats and equal rows.
    rows = [(i, "hot", f"Text {i}") for i in range(530)] + [(i, f"s{i % 9}", "é" * (i % 3)) for i in range(40)]
    rows += [(1, "zz", ""), (2, None, None), (None, None, "B"), (7, "twice", "A"), (7, "twice", "B"), (8, "Z", "x")]
    rows += [(9, "equal", "same")] * 40
    RND.shuffle(rows)
    docs = spark.createDataFrame(rows, "id bigint, source string, text string").withColumn("root", F.lit("clash"))
    leaf = manifest.leaf_digest([F.col(c) for c in COLUMNS])
    found = manifest.prove_rows(docs, "id", "source", leaf, COLUMNS).withColumn(
        "folded", manifest.fold(F.col("leaf"), F.col("way_up"))).collect()

    byte_order = lambda text: (text is not None, (text or "").encode())
    trees = {source: sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
             for source in sorted({r[1] for r in rows}, key=byte_order)}
    grown = {source: grow([leaf_of(r) for r in own]) for source, own in trees.items()}
    root, upper = grow([subroot for subroot, _ in grown.values()])
    expected = [(*r, leaf_of(r), grown[source][0], root, "".join(way + above), root)
                for (source, own), above in zip(trees.items(), upper) for r, way in zip(own, grown[source][1])]
    got = [(r.id, r.source, r.text, r.leaf, r.subroot, r.root, "".join(x.before + x.after for x in r.way_up), r.folded)
           for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_small_and_empty_tables_have_proofs(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "id bigint, source string, text string")
    leaf = manifest.leaf_digest([F.col(c) for c in COLUMNS])
    only = manifest.prove_rows(docs, "id", "source", leaf, ["id"]).first()
    assert only.root == only.subroot == only.leaf == leaf_of((1, "a", "x")) and only.way_up == []
    assert manifest.prove_rows(docs.limit(0), "id", "source", leaf, ["id"]).count() == 0


def test_a_changed_row_no_longer_leads_to_the_root(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "en", 3, "ABC" if i % 2 else "abc") for i in range(60)] + [(60, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in manifest.document_proofs(spark, str(tmp_path)).withColumn(
        "number", F.crc32(F.col("doc_id").cast("string"))).collect()}
    assert len(found) == 61
    for i, r in found.items():
        assert r.verified == (r.folded_root == r.root) == (i == 60 or not (r.number % 5 == 0 and i % 2))
    assert not all(r.verified for r in found.values())


def test_clusters_equal_a_plain_calculation(spark):
    near = [[RND.gauss(3 * (k % 5), 0.3) for _ in range(4)] for k in range(200)]
    vectors = [*near, near[0], near[0], None, [], [1.0] * 3, [None, 1.0, 1.0, 1.0], [math.nan] * 4, [math.inf] * 4, [0.0] * 4]
    table = spark.createDataFrame(list(enumerate(vectors)), "id bigint, embedding array<double>").withColumn(
        "cluster", F.lit("clash"))
    found = centroids.cluster_vectors(table, "id", ["id", "cluster"], dimensions=4, clusters=6, rounds=3, scale=8)
    usable = {i: [math.floor(8 * x) for x in v] for i, v in enumerate(vectors)
              if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)}
    means = [usable[i] for i in sorted(usable, key=lambda i: sha(f"1:{i}"))[:6]]
    for step in range(4):
        best = {i: min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(means)) for i, v in usable.items()}
        if step < 3:
            own = [[usable[i] for i in usable if best[i][1] == k] for k in range(6)]
            means = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, means)]
    total = [sum(d for d, k in best.values() if k == c) for c in range(6)]
    expected = {i: (k, d, total[k], sum(total), sha(",".join(map(str, means[k])))) for i, (d, k) in best.items()}
    assert {r.id: tuple(r)[1:] for r in found.collect()} == expected


@pytest.mark.parametrize("rows", [[], [(1, [1e30, -1e30])], [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [9.0, 9.0])]])
def test_few_or_huge_vectors(spark, rows):
    table = spark.createDataFrame(rows, "id bigint, embedding array<double>")
    found = centroids.cluster_vectors(table, "id", ["id"], dimensions=2).collect()
    assert len(found) == len(rows) and all(r.distance == 0 for r in found)
