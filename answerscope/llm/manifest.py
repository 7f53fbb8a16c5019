"""A Merkle manifest of a dataset: one digest for all rows, and for each row a short proof.

The rows of each group (such as a language) form a tree, whose nodes are runs of eight nodes of the
level below. A level is one grouped aggregate: eight columns, one for each slot, hold the digests of
a run. All columns concatenated give the digest of the run, and all but a node's own its siblings.
The tops of the groups' trees form a last tree, whose top stands for the whole dataset.

Whoever holds a row, its siblings on the way up and the top can tell whether the row was changed,
without the rest of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerscope.llm.storage import small_side, stored

FANOUT = 8

_SLOTS = [f"slot{i}" for i in range(FANOUT)]
_SIBLINGS = [f"sibling{i}" for i in range(FANOUT)]


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values, each as its number of bytes, a colon and the value, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings on the way up, from left to right on each level."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def folded(digest: Column | str, path: Column | str) -> Column:
    """The top that results from a row's digest and the siblings on its way up."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, key, ...) as trees: a number for each group in order, each node's place and the tree's width.

    The nodes are sorted in ranges over all tasks, so that a large group is numbered by many.
    """
    by = ["group", "key", "digest"]
    nodes = stored(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()), "sorted_nodes")
    nodes = nodes.withColumn("range", F.shiftright("at", 33))
    group = Window.partitionBy("group")
    ranges = nodes.groupBy("group", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        F.col("group").alias("g"), F.col("range").alias("r"),
        F.min("first").over(group).alias("tree"), F.sum("n").over(group).alias("width"),
        (F.col("first") - F.sum("n").over(group.orderBy("range")) + F.col("n")).alias("shift"))
    ranges = small_side(stored(ranges, "node_ranges"))
    return (nodes.join(ranges, F.col("group").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
            .withColumn("place", F.col("at") - F.col("shift")).drop("g", "r", "at", "range", "shift"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees, the lowest first; a tree's top has width 1."""
    levels, width = [nodes], nodes.agg(F.max("width")).first()[0] or 0
    while width > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(slot) for i, slot in enumerate(_SLOTS)]
        runs = (levels[-1].where("width > 1").groupBy("tree", "width", F.floor(F.col("place") / FANOUT).alias("run")).agg(*slots)
                .select("tree", F.ceil(F.col("width") / FANOUT).alias("width"), F.col("run").alias("place"),
                        F.sha2(F.concat_ws("", *_SLOTS), 256).alias("digest"), *_SLOTS))
        levels.append(stored(runs, "node_runs"))
        width = -(-width // FANOUT)
    return levels


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level with ``subroot``, ``root`` and ``path``, handed down from ``tops`` (tree, root, path)."""
    nodes = None
    for level in reversed(levels):
        found = level.where("width = 1").join(tops, "tree").withColumn("subroot", F.col("digest"))
        if nodes is not None:
            runs = nodes.select("tree", F.col("place").alias("run"), "subroot", "root", F.col("path").alias("above"),
                                *[F.col(slot).alias(sibling) for slot, sibling in zip(_SLOTS, _SIBLINGS)])
            slot = F.col("place") % FANOUT
            before = F.concat_ws("", *[F.when(slot > i, F.col(sibling)) for i, sibling in enumerate(_SIBLINGS)])
            after = F.concat_ws("", *[F.when(slot < i, F.col(sibling)) for i, sibling in enumerate(_SIBLINGS)])
            below = (level.where("width > 1").withColumn("run", F.floor(F.col("place") / FANOUT)).join(runs, ["tree", "run"])
                     .withColumn("path", F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), F.col("above")))
                     .drop("run", "above", *_SIBLINGS))
            found = found.unionByName(below)
        nodes = found
    return nodes


def with_proofs(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot`` (the top of their group), ``root`` (of all) and ``path``.

    ``path`` holds, for each level from the row up, the digests ``before`` and ``after`` its own run of nodes.
    In each group rows ascend by ``key``, those with equal keys by ``digest``; groups ascend too, and nulls come first.
    Equal rows are leaves of their own. Without rows the result is empty.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = _levels(_numbered(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                           F.struct(*names).alias("row"))))
    subroots = reduce(DataFrame.unionByName, [level.where("width = 1").select("tree", "digest") for level in leaves])
    trunk = _levels(_numbered(subroots.select(F.lit(0).alias("group"), F.col("tree").alias("key"), "digest")))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = trunk[-1].where("width = 1").select("tree", F.col("digest").alias("root"), no_path.alias("path"))
    tops = _with_paths(trunk, root).select(F.col("key").alias("tree"), "root", "path")
    return _with_paths(leaves, tops).select("row.*", "subroot", "root", "path")


def verified_copy(originals: DataFrame, received: DataFrame, group: str, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, leaf, subroot, root, proof_sha256, folded_root, verified)`` for each row of ``originals``.

    ``leaf`` is the digest of the original's ``columns``. ``folded_root`` is the top that follows from the row with
    the same ``key`` in ``received`` and the original siblings; the row is ``verified`` when it equals ``root``. A row that
    was not received has no ``folded_root`` and is not verified. Of several rows with one key, an unchanged one counts first.
    """
    came = received.groupBy(F.struct(key).alias("id")).agg(F.collect_set(row_digest(*columns)).alias("came"))
    sent = originals.select(F.struct(key).alias("id"), F.col(group).alias("group"), row_digest(*columns).alias("leaf"))
    rows = stored(sent.join(came, "id", "left").select(
        F.col(f"id.{key}").alias("key"), "group", "leaf",
        F.when(F.array_contains("came", F.col("leaf")), F.col("leaf")).otherwise(F.array_min("came")).alias("received")), "row_digests")
    folded_root = folded("received", "path")
    return with_proofs(rows, "group", "key", "leaf").select(
        F.col("key").alias(key), "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
        folded_root.alias("folded_root"), F.coalesce(folded_root == F.col("root"), F.lit(False)).alias("verified"))
