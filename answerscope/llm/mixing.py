"""Mix sources of documents to target weights by thresholds on a hash of each document.

A source that should give ``target`` words out of ``source_size`` gives every document
``target // source_size`` times, and once more those documents whose hash lies below the
source's threshold. Thresholds come from histograms: words are summed by source and hash bucket,
the bucket in which the budget runs out is found, and only that bucket is split further. No
document is ever sorted, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table, small_side, stored
from answerscope.llm.text_columns import count_words

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3

# Document hashes have 60 bits; each histogram splits by the next 10 of them.
HASH_BITS = 60
BUCKET_BITS = 10


def document_hash() -> Column:
    """A 60-bit hash of a row's id and text, so that rows without an id differ too."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Give the distinct sources, by code point with null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, max_copies: int = MAX_COPIES, share: float = 1.0) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: one row per source.

    The targets share out ``share`` of all words by weight. None exceeds ``max_copies`` times its
    source; what is cut off goes to the others by weight. In order of how soon they fill up,
    the first source that stays below its limit when all before it are full sets the level.
    """
    limit, every = F.col("source_size") * float(max_copies), Window.partitionBy()
    full_at = F.col("limit") / F.col("weight")
    order = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    spent, gone = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    level = (share * F.sum("source_size").over(every) - spent) / (F.sum("weight").over(every) - gone)
    reached = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (sources.withColumn("limit", limit).withColumn("full_at", full_at).withColumn("level", level)
            .withColumn("target", F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "target"))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``copies`` and ``threshold`` to ``(source, source_size, target)``.

    ``sizes`` holds ``(source, size, hash)`` of every document. The documents of a source with a
    hash below its threshold hold the words that whole copies leave open, up to half of the
    document at the threshold.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("copies", copies.cast("int")), "mix_targets")
    edges = stored(targets.select("source", (F.col("target") - F.col("copies") * F.col("source_size")).alias("room"),
                                  F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("first_hash"),
                                  F.lit(1).cast("long").alias("last_hash"), F.lit(0).cast("long").alias("words"))
                   .where("room > 0"), "mix_edges")
    shift = HASH_BITS
    while shift and not edges.where("first_hash < last_hash").isEmpty():
        known, shift = shift, shift - BUCKET_BITS
        open_ = small_side(edges.select(F.col("source").alias("of"), "room", F.col("bucket").alias("within")))
        buckets = (sizes.where("size > 0").join(open_, F.col("source").eqNullSafe(F.col("of")))
                   .where(F.shiftright("hash", known) == F.col("within"))
                   .groupBy("source", "room", F.shiftright("hash", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.min("hash").alias("first_hash"),
                        F.max("hash").alias("last_hash")))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        last = F.max("bucket").over(Window.partitionBy("source"))
        edges = stored(
            buckets.withColumn("so_far", so_far).withColumn("last", last)
            .where("so_far > room or bucket = last").groupBy("source")
            .agg(F.min_by(F.struct(F.expr("room - (so_far - words)").alias("room"), "bucket", "first_hash",
                                   "last_hash", "words"), "bucket").alias("edge"))
            .select("source", "edge.*"), "mix_edges")
    # The document at the threshold is taken if that brings the source closer to its target.
    edges = edges.select(F.col("source").alias("of"), (
        F.col("first_hash") + F.when(2 * F.col("room") >= F.col("words"), 1).otherwise(0)).alias("threshold"))
    return targets.join(edges, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", count_words("text").alias("size"), document_hash().alias("hash"))


def mix_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``(source, source_size, target, copies, threshold)``."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return stored(hash_thresholds(sizes, fill_targets(cyclic_weights(sources, weights), max_copies)), "mix_plan")


def times_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``times`` and the plan's columns to rows that have ``source`` and ``hash``."""
    plan = plan.withColumnRenamed("source", "of")
    return docs.join(small_side(plan), F.col("source").eqNullSafe(F.col("of")), "left").withColumn(
        "times", F.col("copies") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)).drop("of")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs`` (doc_id, source, text).

    ``size`` counts words, ``target`` is what the row's source should give and ``taken`` what the
    mix takes of the row, repeats counted. A null source is a source of its own; a null or empty
    text has size 0 and takes nothing. Equal rows share one hash and are taken alike. Results
    depend on the rows alone, so reruns agree. Other columns are ignored.
    """
    sizes = stored(document_sizes(docs), "document_sizes")
    return times_taken(sizes, mix_plan(sizes, weights, max_copies)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(read_table(spark, root, "documents"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; rows without words go."""
    plan = mix_plan(stored(document_sizes(docs), "document_sizes"))
    chosen = times_taken(docs.select(F.struct(*docs.columns).alias("row"), "source", document_hash().alias("hash"),
                                     count_words("text").alias("size")), plan)
    return (chosen.where("size > 0").select("row", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
            .select("row.*"))
