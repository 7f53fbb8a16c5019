"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction, and a vector passes it when it points far enough that way. Close
vectors pass many of the same filters, others hardly share any, so vectors are joined on the
filters they pass and the pairs are verified. Directions join one random code word for each half
of the dimensions (a product code), after a random rotation that spreads every vector's weight
evenly over both halves. A vector finds all filters that it passes by adding up
its scores with the words of both halves, without looking at every direction.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.components import connected_components
from answerscope.llm.storage import read_table, small_side, stored

MIN_COSINE = 0.93

# Filters of each product code that a vector passes on average, and the words of a small table's
# codes. Narrower caps part close vectors more often, so each doubling of the words adds a code to
# the first ones. Simulated with up to 140,000 words (a billion vectors), two vectors at a cosine
# of 0.93 have a filter in common in more than 99 cases of 100.
CODES = 9
FILTERS_PASSED = 8
LEAST_WORDS = 512
# Shorter vectors are rotated into so many dimensions, as few cannot share out the weight evenly.
LEAST_DIMS = 64
# Filters of a code for each distinct vector: keeps chance meetings in proportion to the vectors.
FILTERS_PER_VECTOR = 20


def _rotation(random: np.random.Generator, width: int) -> np.ndarray:
    """A uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(random.standard_normal((width, width)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


class CapFilters:
    """Product codes of random directions for vectors of ``dims`` dimensions.

    A direction joins one code word for either half of the dimensions, which each code rotates
    anew. ``n_vectors`` sets how many words there are: more vectors get more and narrower caps.
    """

    def __init__(self, dims: int, n_vectors: int, seed: int = 7):
        random = np.random.Generator(np.random.PCG64(seed))
        self.words = max(LEAST_WORDS, int((FILTERS_PER_VECTOR * n_vectors) ** 0.5))
        self.least = NormalDist().inv_cdf(1 - FILTERS_PASSED / self.words**2)
        width = max(dims, LEAST_DIMS)
        self.codes = [(_rotation(random, width)[:dims], random.standard_normal((width, self.words), dtype=np.float32))
                      for _ in range(CODES + int(np.log2(self.words / LEAST_WORDS)))]

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filters whose direction scores at least ``least`` with a unit vector: rows and filters."""
        rows, filters = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        vectors = vectors.astype(np.float32)
        for number, (rotation, words) in enumerate(self.codes):
            rotated, half = vectors @ rotation, len(words) // 2
            first, second = rotated[:, :half] @ words[:half], rotated[:, half:] @ words[half:]
            for row, (x, y) in enumerate(zip(first, second)):
                # Only words that reach the threshold with the best of the other half can count.
                i, j = np.flatnonzero(x >= self.least - y.max()), np.flatnonzero(y >= self.least - x.max())
                at, to = np.nonzero(x[i][:, None] + y[j] >= self.least)
                rows.append(np.full(len(at), row))
                filters.append((number * self.words + i[at]) * self.words + j[to])
        return np.concatenate(rows), np.concatenate(filters)


def _vectors(column: pa.Array) -> list[np.ndarray]:
    """The lists of an Arrow column in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(values, ends[:-1])


def _filters_passed(vectors: DataFrame, n_vectors: int) -> DataFrame:
    """``(label, dims, key, filter)``: every filter that each vector passes."""
    def rows(batches):
        codes: dict[int, CapFilters] = {}
        for batch in batches:
            vectors = _vectors(batch.column("embedding")) if len(batch) else []
            for dims in {len(v) for v in vectors}:
                if dims not in codes:
                    codes[dims] = CapFilters(dims, n_vectors)
                alike = np.array([i for i, v in enumerate(vectors) if len(v) == dims])
                for some in np.array_split(alike, -(-len(alike) // 256)):
                    units = np.stack([vectors[i] / np.linalg.norm(vectors[i]) for i in some])
                    at, filters = codes[dims].passed(units)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(name).take(pa.array(some[at])) for name in ("label", "dims", "key")]
                        + [pa.array(filters)], names=["label", "dims", "key", "filter"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("label", "dims", "key", "embedding").mapInArrow(
        rows, f"label {label}, dims int, key long, filter long")


def _verified(vectors: DataFrame, pairs: DataFrame, min_cosine: float) -> DataFrame:
    """The pairs whose cosine, in double precision, reaches ``min_cosine``."""
    def rows(batches):
        for batch in batches:
            if not len(batch):
                continue
            close = [float(x @ y) >= min_cosine * float(np.linalg.norm(x) * np.linalg.norm(y))
                     for x, y in zip(_vectors(batch.column("x")), _vectors(batch.column("y")))]
            yield batch.select(["a", "b"]).filter(pa.array(close))

    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(vectors.select(F.col("key").alias(side), F.col("embedding").alias(name)), side)
    return pairs.mapInArrow(rows, "a long, b long")


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``rows`` (vec_id, embedding, label).

    Vectors of equal label and length are linked when their cosine is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id
    that links reach, and ``kept`` marks the row that has it. Equal vectors take part once and
    count as often as they occur. Vectors that are null, empty or zero, hold a null or non-finite
    component, or have no label are linked with nothing and kept. Pairs are found by random filters:
    every link returned is verified, and fewer than one in a hundred at the threshold is missed,
    fewer above it.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.exists(values, lambda v: v != 0)
              & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
    keyed = rows.select("vec_id", "label", values.alias("embedding"), F.when(
        F.coalesce(usable, F.lit(False)), F.xxhash64("label", values)).alias("key"))
    vectors = stored(keyed.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"),
        F.min("vec_id").alias("lowest")).withColumn("dims", F.size("embedding")), "distinct_vectors")
    passed = stored(_filters_passed(vectors, vectors.count()), "filters_passed")
    x, y = passed.alias("x"), passed.alias("y")
    pairs = stored(x.join(y, ["label", "dims", "filter"]).where("x.key < y.key").select(
        F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct(), "vector_pairs")
    links = stored(_verified(vectors, pairs, min_cosine), "vector_links")

    copies = vectors.select(F.col("key").alias("b"), "copies")
    both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = both_ways.join(small_side(copies), "b").groupBy("a").agg(F.sum("copies").alias("linked"))
    groups = connected_components(links)
    grouped = stored(vectors.select("key", "copies", "lowest").join(groups, F.col("key") == F.col("node"), "left")
                     .join(degrees, F.col("key") == F.col("a"), "left").select(
        "key", "lowest", F.coalesce("component", "key").alias("group"),
        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector_groups")
    lowest = grouped.groupBy("group").agg(F.min("lowest").alias("component_id"))
    per_key = stored(grouped.join(lowest, "group").select("key", "n_links", "component_id"), "vector_results")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(small_side(per_key), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates in the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
