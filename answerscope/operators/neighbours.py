"""The most similar profiles of a large set, by cosine, without comparing all pairs.

Users with the same proportions are one profile, however many they are. Profiles are sorted several
times, each time by the sides of random planes they lie on, so that similar ones come close to each other, and
each is compared with the block around it. A tag that a third of all users share thus makes no list of
pairs: the work grows with the number of profiles, and with the number of sorts, which follows its logarithm.
Only a fixed number of sorts moves the profiles between tasks. Each task then sorts its own range again, in other ways.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.operators.broadcast import lookup_join
from answerscope.sources.files import stored

# Profiles that are compared with each other in each sort.
BLOCK = 512
# Sorts of all profiles, and profiles in one range of them.
WHOLE_SORTS = 8
RANGE = BLOCK * 64
PLANES = 62


def _flat(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of the batch, each entry's feature and weight, and each profile's first entry."""
    features, weights = batch.column("features"), batch.column("weights")
    starts = np.r_[0, np.cumsum(features.value_lengths().to_numpy())[:-1]].astype(np.int64)
    encoded = features.flatten().dictionary_encode()
    values = weights.flatten().to_numpy()
    lengths = np.diff(starts, append=len(values))
    norms = np.sqrt(np.add.reduceat(values * values, starts))
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), values / np.repeat(norms, lengths), starts


def _sides(features: list[str], which: np.ndarray, weights: np.ndarray, starts: np.ndarray, seed: int, n_sorts: int) -> Iterator[np.ndarray]:
    """For each sort, the sides of its planes that each profile lies on, as the bits of a number."""
    planes = np.stack([np.random.Generator(np.random.PCG64([seed, xxhash.xxh3_64_intdigest(feature)])).standard_normal(
        (n_sorts, PLANES), np.float32) for feature in features])
    for sort in range(n_sorts):
        yield (np.add.reduceat(planes[which, sort] * weights[:, None], starts) > 0) @ (1 << np.arange(PLANES)[::-1])


def _sorts(profiles: DataFrame, n_sorts: int) -> DataFrame:
    """``(sort, sides, profile, features, weights)``: every profile once for each sort."""
    def rows(batches):
        for batch in batches:
            if not len(batch):
                continue
            for sort, sides in enumerate(_sides(*_flat(batch), 0, n_sorts)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), sort, np.int32)), pa.array(sides), *batch.columns],
                                                 names=["sort", "sides", *batch.schema.names])

    return profiles.mapInArrow(rows, "sort int, sides long, profile string, features array<string>, weights array<double>")


def _nearest_in_range(batch: pa.RecordBatch, k: int, seed: int, n_sorts: int) -> pa.RecordBatch:
    """Up to ``k`` of the most similar others of each profile of ``batch``, found in ``n_sorts`` sorts of it."""
    features, which, weights, starts = _flat(batch)
    lengths = np.diff(starts, append=len(which))
    nearest, similarity = np.zeros((len(batch), k), np.int64), np.zeros((len(batch), k))
    place = np.full(len(batch), -1)
    for sides in _sides(features, which, weights, starts, seed, n_sorts):
        for block in np.array_split(np.argsort(sides, kind="stable"), math.ceil(len(batch) / BLOCK)):
            size, rows = lengths[block], np.arange(len(block))
            entries = np.repeat(starts[block] - np.cumsum(size) + size, size) + np.arange(size.sum())
            distinct, column = np.unique(which[entries], return_inverse=True)
            matrix = np.zeros((len(block), len(distinct)))
            matrix[np.repeat(rows, size), column] = weights[entries]
            found = matrix @ matrix.T
            np.fill_diagonal(found, 0)
            # Those found in an earlier sort do not count again.
            place[block] = rows
            known = np.where(similarity[block] > 0, place[nearest[block]], -1)
            found[np.nonzero(known >= 0)[0], known[known >= 0]] = 0
            place[block] = -1
            new = np.argpartition(-found, min(k, len(block)) - 1, axis=1)[:, :k]
            both = np.hstack([similarity[block], np.take_along_axis(found, new, 1)])
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            nearest[block] = np.take_along_axis(np.hstack([nearest[block], block[new]]), best, 1)
            similarity[block] = np.take_along_axis(both, best, 1)
    keep, profile = similarity > 0, batch.column("profile")
    return pa.RecordBatch.from_arrays(
        [profile.take(pa.array(np.nonzero(keep)[0])), profile.take(pa.array(nearest[keep])), pa.array(np.minimum(similarity[keep], 1.0))],
        names=["profile", "neighbour", "similarity"])


def similar_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """``(profile, neighbour, similarity)``: up to ``k`` of the most similar others of each profile.

    ``profiles`` holds ``profile`` (a unique string), ``features`` and ``weights``. Every similarity is exact.
    """
    profiles = stored(profiles.select("profile", "features", "weights"), "profiles")
    count = profiles.count()
    whole_sorts, range_sorts = 1, 1
    if count > BLOCK:
        whole_sorts, range_sorts = WHOLE_SORTS, math.ceil((12 + 4 * math.ceil(math.log2(count / BLOCK))) / WHOLE_SORTS)

    def rows(batches):
        batches = list(batches)
        if not batches:
            return
        whole = pa.Table.from_batches(batches).combine_chunks()
        for sort in whole["sort"].unique().to_pylist():
            for batch in whole.filter(pc.equal(whole["sort"], sort)).combine_chunks().to_batches():
                yield _nearest_in_range(batch, k, 1 + sort, range_sorts)

    near = (_sorts(profiles, whole_sorts).repartitionByRange(max(whole_sorts, count * whole_sorts // RANGE), "sort", "sides")
            .mapInArrow(rows, "profile string, neighbour string, similarity double")
            .repartition("profile").groupBy("profile", "neighbour").agg(F.max("similarity").alias("similarity")))
    best = Window.partitionBy("profile").orderBy(F.desc("similarity"), "neighbour")
    return near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def similar_users(counts: DataFrame, k: int) -> DataFrame:
    """``(user_id, rank, similar_user_id, similarity)``: the ``k`` users most similar to each user.

    ``counts`` has one row per ``user_id`` and ``feature`` with a positive ``n``. A few similar users may be missed.
    """
    least = F.array_min(F.transform("profile", lambda entry: entry["n"]))
    profiles = (counts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("feature", "n"))).alias("profile"))
                .select("user_id", F.transform("profile", lambda entry: entry["feature"]).alias("features"),
                        F.transform("profile", lambda entry: entry["n"] / least).alias("weights")))
    # Equal proportions give equal quotients, and so the same key.
    users = stored(profiles.withColumn("profile", F.md5(F.to_json(F.struct("features", "weights")))), "user_profiles")
    distinct = users.groupBy("profile").agg(F.first("features").alias("features"), F.first("weights").alias("weights"))
    near = similar_profiles(distinct, k)
    near = near.unionByName(distinct.select("profile", F.col("profile").alias("neighbour"), F.lit(1.0).alias("similarity")))
    # One more than k of them stand for all users with a profile, so that k are left without the user.
    first = Window.partitionBy("profile").orderBy("user_id")
    some = (users.select("profile", "user_id").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
            .groupBy(F.col("profile").alias("neighbour")).agg(F.collect_list("user_id").alias("users")))
    best = Window.partitionBy("profile").orderBy(F.desc("similarity"), "user")
    lists = (near.join(some, "neighbour").select("profile", "similarity", F.explode("users").alias("user"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .groupBy("profile").agg(F.sort_array(F.collect_list(F.struct("place", "user", "similarity"))).alias("similar")))
    others = F.slice(F.filter("similar", lambda other: other["user"] != F.col("user_id")), 1, k)
    return (lookup_join(users.select("user_id", "profile"), lists, "profile").select("user_id", F.posexplode(others).alias("at", "other"))
            .select("user_id", (F.col("at") + 1).alias("rank"), F.col("other.user").alias("similar_user_id"), "other.similarity"))
