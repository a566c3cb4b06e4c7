"""A Merkle manifest of a table: one digest for every row, every source and the whole.

Each row is a leaf. The leaves of a source, by id, form a tree whose nodes have up to 16
children; the roots of these trees form one more tree. Nodes are stored as records that
lead from a digest to the digests of its children. To prove that a row belongs to the
table, a request descends from the root. At each node the next digit of the row's rank
(base 16) selects a child, and the digests of all others are collected. Reversed, they lead
from the leaf back up to the root.

Ranks come from sorted ranges, so no task has to hold a whole source. Requests that share
their leading digits descend as one, so the upper part of a way is walked once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ranking import global_rank
from vitrine.session import materialize

FANOUT = 16
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each as byte count, colon and text; ``-`` stands for NULL."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _parent(place: Column) -> Column:
    return F.floor(place / FANOUT).cast("bigint")


def _height(leaves: Column) -> Column:
    """How often a run of nodes has to be grouped until one is left."""
    limits, limit = [], 1
    while limit < 1 << 62:
        limits.append((leaves > limit).cast("int"))
        limit *= FANOUT
    return sum(limits[1:], limits[0])


def store_trees(leaves: DataFrame) -> list[DataFrame]:
    """Write the nodes of all trees, one table for each height above the leaves.

    ``leaves`` has ``tree, height`` (of its root), ``place`` (from 0, without gaps) and
    ``digest``. The tables add ``children``, the digests from left to right. The first
    element is ``leaves`` itself.
    """
    top = leaves.agg(F.max("height")).first()[0] or 0
    levels = [leaves]
    for at in range(1, top + 1):
        below = levels[-1].where(F.col("height") >= at)
        runs = below.groupBy("tree", "height", _parent(F.col("place")).alias("place")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
            .alias("children"))
        levels.append(materialize(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256))))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the root of every tree."""
    found = levels[0].where("height = 0").select("tree", "digest")
    for at, nodes in enumerate(levels[1:], start=1):
        found = found.union(nodes.where(F.col("height") == at).select("tree", "digest"))
    return found


def descend(levels: list[DataFrame], starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to each requested leaf the columns of its tree's start, and extend the start's ``path``.

    ``starts`` has one row per tree: ``tree, digest`` (of the root), ``path`` (what was collected
    above it) and others, which every leaf below gets. ``requests`` holds ``tree, height, place``
    of the leaves in question and any other columns.
    """
    wanted = [requests]
    for _ in levels[1:]:
        above = wanted[-1].where(F.col("height") >= len(wanted))
        wanted.append(above.select("tree", "height", _parent(F.col("place")).alias("place")).distinct())
    carried = [c for c in starts.columns if c not in ("tree", "digest", "path")]
    reached = None
    for at in reversed(range(len(levels))):
        # Trees of this height are entered here; the others were entered further up.
        entered = wanted[at].where(F.col("height") == at).join(starts, "tree")
        if reached is None:
            reached = entered
            continue
        records = levels[at + 1].select("digest", "children").dropDuplicates(["digest"])
        opened = reached.join(records, "digest").select("tree", F.col("place").alias("_above"), "children", "path",
                                                        *carried)
        below = wanted[at].where(F.col("height") > at).withColumn("_above", _parent(F.col("place")))
        digit = (F.col("place") % FANOUT).cast("int")
        others = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                          F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
        selected = below.join(opened, ["tree", "_above"]).select(
            *wanted[at].columns, F.get("children", digit).alias("digest"),
            F.array_append("path", others).alias("path"), *carried)
        reached = selected.unionByName(entered.select(*selected.columns))
    return reached


def fold(leaf: Column, way_up: Column) -> Column:
    """The root digest that follows from a leaf and the digests beside its way up."""
    return F.aggregate(way_up, leaf, lambda digest, beside: F.sha2(
        F.concat(beside["before"], digest, beside["after"]), 256))


def prove_rows(rows: DataFrame, id_col: str, source_col: str, leaf: Column, keep: list[str]) -> DataFrame:
    """Return the ``keep`` columns with ``leaf, subroot, root`` and the way up from each row.

    ``way_up`` lists, from the leaf to the root, the digests before and after the node on the
    way. A missing source or id comes first. Rows with equal ids are ordered by their digests;
    equal rows each have a leaf. An empty table has no root and gives no rows.
    """
    # Written first: equal rows are told apart by a number that must not change later on.
    digests = materialize(rows.select(F.struct(*keep).alias("_row"), F.col(source_col).alias("_source"),
                                      F.col(id_col).alias("_id"), leaf.alias("_leaf"))
                          .withColumn("_copy", F.monotonically_increasing_id()))
    order = [F.col("_source").asc_nulls_first(), F.col("_id").asc_nulls_first(), F.col("_leaf"), F.col("_copy")]
    ranked = global_rank(digests, order).withColumn(
        "_key", F.coalesce(F.concat(F.lit("="), F.col("_source").cast("string")), F.lit("-")))
    spans = ranked.groupBy("_key").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("leaves"))
    sources = materialize(global_rank(spans, [F.col("first")], rank_col="tree"))
    placed = ranked.join(sources, "_key").select(
        "_row", "tree", _height(F.col("leaves")).alias("height"), (F.col("rank") - F.col("first")).alias("place"),
        F.col("_leaf").alias("digest"))
    leaves = materialize(placed)
    trees = store_trees(leaves.select("tree", "height", "place", "digest"))

    # The roots of the sources are the leaves of one tree above them.
    subroots = roots(trees).select(
        F.lit(0).cast("bigint").alias("tree"), _height(F.lit(sources.count())).alias("height"),
        (F.col("tree") - 1).alias("place"), "digest")
    upper = store_trees(materialize(subroots))
    whole = roots(upper).select("tree", "digest", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    entries = descend(upper, whole, upper[0].select("tree", "height", "place")).select(
        (F.col("place") + 1).alias("tree"), "digest", F.col("digest").alias("subroot"), "root", "path")
    requests = leaves.select("_row", "tree", "height", "place")
    return descend(trees, materialize(entries), requests).select(
        "_row.*", F.col("digest").alias("leaf"), "subroot", "root", F.reverse("path").alias("way_up"))


def document_proofs(spark: SparkSession, base_path: str) -> DataFrame:
    """Prove every document against the manifest, a fifth of them after their text was put in lower case."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    number = F.crc32(F.col("doc_id").cast("string"))
    changed = [F.translate("text", UPPER, LOWER) if c == "text" else F.col(c) for c in LEAF_COLUMNS]
    docs = docs.select(*LEAF_COLUMNS, F.when(number % 5 == 0, leaf_digest(changed)).alias("changed_leaf"))
    proved = prove_rows(docs, "doc_id", "source", leaf_digest([F.col(c) for c in LEAF_COLUMNS]),
                        ["doc_id", "changed_leaf"])
    beside = F.array_join(F.transform("way_up", lambda x: F.concat(x["before"], x["after"])), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        fold(F.coalesce("changed_leaf", "leaf"), F.col("way_up")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
