"""Exact Jaccard join of documents on their word shingles, and the groups it forms.

A document is the set of its distinct runs of five words. Two documents are linked when the
Jaccard similarity of their sets reaches a threshold. All such links are respected, but most
are never compared:

* Documents with equal sets share one set key, so copies take part once.
* An inverted index lists, for each shingle of a set's prefix, the sets that hold it. Shingles
  that recur within a block of documents come last in the order that defines the prefix, so
  passages shared by many documents stay out of the index.
* In each list the sets of similar size are first compared only with the list's leader. Sets
  found to be linked with it take over the leader's answers: they are in its group already and
  are not compared with each other.
* What is left are pairs of one list in different groups. Sizes and positions in the list entries
  bound the overlap still possible, and pairs that cannot reach the threshold are dropped.
* Before two sets are compared, short parity bitmaps bound how much they differ at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.llm.components import connected_components
from answerscope.llm.storage import read_table, small_side, stored
from answerscope.llm.words import ngram_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Shingles that the order puts last: a hint for speed that fits in every task. Any set of shingles
# gives the same result.
COMMON_SHINGLES = 262_144
# A shingle is common where so many different documents of one block hold it.
COMMON_IN_BLOCK = 2
BLOCK_DOCUMENTS = 4096
# Tasks over which the index entries of one common shingle are spread.
COMMON_SPREAD = 64


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, block in text_blocks(texts):
        hashes, bounds = word_hashes(block)
        runs = ngram_hashes(hashes, words).view(np.int64)
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if stop - start >= words:
                yield np.unique(runs[start:stop - words + 1])
            elif stop > start:
                yield ngram_hashes(hashes[start:stop], stop - start).view(np.int64)
            else:
                yield np.empty(0, np.int64)


def _set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit fingerprint of the whole set; none for an empty one."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def _parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For about two bits per shingle, whether an odd number of shingles falls on the bit.

    Where the bitmaps of two sets differ, the sets differ in a shingle, so the number of unequal
    bits never exceeds the number of shingles that only one of the sets holds.
    """
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    counts = np.bincount(shingles & (bits - 1), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def _recurring(sets: dict[int, np.ndarray]) -> np.ndarray:
    if len(sets) < COMMON_IN_BLOCK:
        return np.empty(0, np.int64)
    shingles, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
    return shingles[counts >= COMMON_IN_BLOCK]


def document_sets(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bits, recurring)`` for each row of ``docs`` (doc_id, text).

    ``recurring`` is null but for one row of each block of documents, which lists the shingles
    that several different documents of the block hold.
    """
    def rows(batches):
        block: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, sizes, bits, recurring = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                key = _set_key(shingles)
                keys.append(key)
                sizes.append(len(shingles))
                bits.append(None if key is None else _parity_bits(shingles))
                recurring.append(None)
                if key is not None:
                    block[key] = shingles
                if len(block) == BLOCK_DOCUMENTS:
                    recurring[-1] = _recurring(block)
                    block = {}
            if keys and recurring[-1] is None:
                recurring[-1] = _recurring(block)
                block = {}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bits, pa.list_(pa.int64())), pa.array(recurring, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bits", "recurring"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {kind}, n_shingles long, set_key long, bits array<long>, recurring array<long>")


def _common_shingles(sets: DataFrame) -> np.ndarray:
    """The shingles reported by most blocks, at most ``COMMON_SHINGLES`` of them, sorted."""
    found = (sets.select(F.explode("recurring").alias("shingle")).groupBy("shingle").count()
             .orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64))


def _prefix_length(size: int, percent: int) -> int:
    """How many first shingles of a set must hold one that any similar enough set shares."""
    return size - -(-percent * size // 100) + 1


def _index_entries(docs: DataFrame, common: np.ndarray, percent: int, words: int) -> DataFrame:
    """``(shingle, set_key, size, position, common)`` for the prefix of every set.

    Copies of a set are indexed once per task.
    """
    common = np.append(common, np.iinfo(np.int64).max)

    def rows(batches):
        seen: set[int] = set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(batch.column("text"), words):
                key = _set_key(shingles)
                if key is None or key in seen:
                    continue
                if len(seen) == 1_000_000:
                    seen.clear()
                seen.add(key)
                is_common = common[np.searchsorted(common, shingles)] == shingles
                order = np.argsort(is_common, kind="stable")[:_prefix_length(len(shingles), percent)]
                found.append((shingles[order], is_common[order], key, len(shingles)))
            if found:
                lengths = [len(x[0]) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[0] for x in found])),
                     pa.array(np.repeat(np.array([x[2] for x in found], np.int64), lengths)),
                     pa.array(np.repeat(np.array([x[3] for x in found], np.int32), lengths)),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                     pa.array(np.concatenate([x[1] for x in found]))],
                    names=["shingle", "set_key", "size", "position", "common"])

    return docs.select(F.col("text").cast("string")).mapInArrow(
        rows, "shingle long, set_key long, size int, position int, common boolean")


def _shared_entries(entries: DataFrame) -> DataFrame:
    """The entries of shingles that more than one set holds.

    Common shingles are shared by definition, so their lists are spread over many tasks.
    """
    part = F.when(F.col("common"), F.pmod("set_key", F.lit(COMMON_SPREAD))).otherwise(0)
    lists = Window.partitionBy("shingle", "part")
    return (entries.withColumn("part", part)
            .withColumn("shared", F.col("common")
                        | (F.min("set_key").over(lists) < F.max("set_key").over(lists)))
            .where("shared").select("shingle", "set_key", "size", "position"))


def _leader_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Each set with the leader of the sets of similar size in each of its lists.

    The leader is the set whose lists are longest in all: of a text and its many edited copies, the
    one nearest to all others, so that most of a group is linked by comparing with it alone.
    """
    lengths = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("length"))
    weights = stored(entries.join(lengths, "shingle").groupBy("set_key").agg(F.sum("length").alias("weight")),
                     "set_weights")
    entries = entries.select("shingle", "set_key", F.floor(
        F.log("size") / F.log(F.lit(100 / percent))).alias("band"))
    leaders = entries.join(small_side(weights), "set_key").groupBy("shingle", "band").agg(
        F.max(F.struct("weight", "set_key")).alias("leader"))
    pair = F.array_sort(F.array("set_key", "leader.set_key"))
    return (entries.join(leaders, ["shingle", "band"]).where("set_key <> leader.set_key")
            .select(pair[0].alias("a"), pair[1].alias("b")).distinct())


def _open_pairs(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list in different groups whose overlap can still reach the threshold.

    The largest group of a list is never joined with itself, so a list that one group fills
    costs nothing.
    """
    entries = entries.join(groups, entries["set_key"] == groups["node"], "left").select(
        "shingle", "set_key", "size", "position",
        F.coalesce("component", "set_key").alias("group"))
    counts = entries.groupBy("shingle", "group").count()
    main = counts.groupBy("shingle").agg(F.max_by("group", F.struct("count", "group")).alias("main"),
                                         F.count(F.lit(1)).alias("n_groups")).where("n_groups > 1")
    entries = entries.join(main.select("shingle", "main"), "shingle")
    x, y = entries.alias("x"), entries.where("group <> main").alias("y")
    small, large = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    still_possible = F.least(F.col("x.size") - F.col("x.position"), F.col("y.size") - F.col("y.position"))
    return (x.join(y, F.col("x.shingle") == F.col("y.shingle"))
            .where(F.col("x.group") != F.col("y.group"))
            .where(100 * small >= percent * large)
            .where((100 + percent) * still_possible >= percent * (small + large))
            .select(F.least("x.set_key", "y.set_key").alias("a"),
                    F.greatest("x.set_key", "y.set_key").alias("b")).distinct())


def _halved(bits: str, like: str):
    """Fold a parity bitmap to the length of a shorter one; the bitmap of sets up to 4/3 the size."""
    half = F.size(like)
    return F.when(F.size(bits) > half, F.zip_with(
        F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(bits))


def _close_pairs(holders: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity bitmaps do not already rule the threshold out."""
    for side in ("a", "b"):
        pairs = pairs.join(holders.select(F.col("set_key").alias(side), F.col("bits").alias(f"bits_{side}"),
                                          F.col("n_shingles").alias(f"size_{side}")), side)
    differ = F.aggregate(F.zip_with(_halved("bits_a", "bits_b"), _halved("bits_b", "bits_a"),
                                    lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return pairs.where((100 + percent) * differ <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select(
        "a", "b")


def _linked(docs: DataFrame, holders: DataFrame, pairs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs of set keys whose Jaccard similarity reaches the threshold, computed exactly."""
    def rows(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(x) for x in found], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                names=["set_key", "shingles"])

    pairs = stored(_close_pairs(holders, pairs, percent), "close_pairs")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    wanted = stored(holders.select("set_key", "doc_id").join(keys, "set_key", "left_semi"), "compared_documents")
    ids = small_side(wanted.select("doc_id")).alias("wanted")
    texts = docs.select("doc_id", F.col("text").cast("string")).alias("docs").join(
        ids, F.col("docs.doc_id").eqNullSafe(F.col("wanted.doc_id")), "left_semi")
    compared = stored(texts.select("text").mapInArrow(rows, "set_key long, shingles array<long>")
                      .join(small_side(wanted.select("set_key")), "set_key", "left_semi"), "compared_sets")
    a = compared.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    b = compared.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILARITY_PERCENT,
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs`` (doc_id, text, ...).

    Documents are linked when ``100 * |A & B| >= percent * |A | B|`` over their sets of distinct
    ``words``-word shingles, letters A to Z in lower case. ``component_id`` is the smallest doc_id
    that links reach. A text of fewer words is one shingle; a null text or one without words has
    none and is linked with nothing, so it is its own component. Repeated rows each get a row;
    a null doc_id counts only where its whole group has no other. Other columns are ignored.
    """
    sets = stored(document_sets(docs, words), "document_sets")
    holders = stored(sets.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")),
        "distinct_sets")
    entries = stored(_shared_entries(_index_entries(docs, _common_shingles(sets), percent, words)),
                     "shingle_index")
    first = stored(_leader_pairs(entries, percent), "leader_pairs")
    links = stored(_linked(docs, holders, first, percent, words), "leader_links")
    rest = stored(_open_pairs(entries, connected_components(links), percent)
                  .join(first, ["a", "b"], "left_anti"), "open_pairs")
    links = links.unionByName(_linked(docs, holders, rest, percent, words))
    groups = stored(connected_components(links), "set_groups")
    sets = sets.select("doc_id", "n_shingles", "set_key").join(
        small_side(groups), F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("group"))
    lowest = sets.where("group is not null").groupBy("group").agg(
        F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return sets.join(lowest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def one_per_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` for each near-duplicate group: that of its smallest doc_id.

    Rows without words are all kept. Of rows that repeat a kept doc_id one stays; rows whose
    doc_id is null stay.
    """
    groups = stored(near_duplicate_groups(docs), "near_duplicate_groups")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is null").unionByName(
        kept.where("doc_id is not null").dropDuplicates(["doc_id"]))
