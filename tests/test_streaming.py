"""Streaming jobs fed the tables in several files, in a shuffled order and across a restart,
must end with the same tables as the batch jobs."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from answerscope.plans import experts as E
from answerscope.plans import locations as L
from answerscope.plans import trends as TR
from answerscope.streaming import jobs as S
from conftest import assert_same_rows


def split_table(root, name, folder, parts, seed=7):
    """Write table ``name`` as ``parts`` files of shuffled rows; returns the file paths."""
    table = pq.read_table(f"{root}/{name}.parquet")
    order = np.random.default_rng(seed).permutation(table.num_rows)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(np.array_split(order, parts)):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.take(chunk), path)
        paths.append(path)
    return paths


def staged_run(tmp_path, root, name, job, parts=6):
    """Run ``job`` over the first half of the files, then again after the rest arrive."""
    src = str(tmp_path / "src")
    stash = str(tmp_path / "stash")
    paths = split_table(root, name, stash, parts)
    os.makedirs(src)
    out = str(tmp_path / "out")
    for p in paths[: parts // 2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    job(src, out)
    for p in paths[parts // 2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    return job(src, out)


def test_stream_question_tags_year(spark, small, tmp_path):
    got = staged_run(tmp_path, small, "posts", lambda src, out: S.stream_question_tags_year(
        spark, src, out, glob="*.parquet", max_files_per_trigger=1))
    assert_same_rows(got, TR.question_tags_year(spark, small, publish=False).toPandas())


def test_stream_user_tag_counts_answers_before_questions(spark, small, tmp_path):
    got = staged_run(tmp_path, small, "posts", lambda src, out: S.stream_user_tag_counts(
        spark, src, out, glob="*.parquet", max_files_per_trigger=1))
    assert_same_rows(got, E.user_tag_counts_of(spark, small).toPandas())


def test_stream_geocode_merge(spark, small, tmp_path):
    got = staged_run(tmp_path, small, "geo_replies", lambda src, out: S.stream_geocode_merge(
        spark, src, out, glob="*.parquet", max_files_per_trigger=1))
    assert_same_rows(got, L.settled_replies_of(spark, small).toPandas())


def test_stream_new_lookup_locations_queues_each_once(spark, small, tmp_path):
    out_holder = {}

    def job(src, out):
        out_holder["out"] = out
        return S.stream_new_lookup_locations(spark, src, out, glob="*.parquet",
                                             max_files_per_trigger=1)

    got = staged_run(tmp_path, small, "members", job).toPandas()
    users = L.located_users_of(spark, small).toPandas()
    want = users.groupby("user_location").user_id.agg(["min", "count"]).reset_index()
    want.columns = ["user_location", "first_user_id", "users"]
    assert_same_rows(spark.createDataFrame(got), want)
    from conftest import duck
    assert_same_rows(spark.createDataFrame(got), duck(small, S.NEW_LOOKUP_LOCATIONS_SQL))
    queue = S.lookup_queue(spark, out_holder["out"]).toPandas()
    assert sorted(queue.user_location) == sorted(want.user_location)
    newer = S.lookup_queue(spark, out_holder["out"], first_batch=1).toPandas()
    assert set(newer.user_location) == set(queue.user_location[queue.batch_id >= 1])
    assert 0 < len(newer) < len(queue)


def test_stream_tag_activity_windows_match_all_days(spark, small, tmp_path):
    import pandas as pd
    got = S.stream_tag_activity_windows(spark, small, str(tmp_path / "w"), watermark="365 days")
    posts = pd.read_parquet(f"{small}/posts.parquet").drop_duplicates("post_id")
    q = posts[(posts.post_type_id == 1) & posts.tags.notna()][["post_id", "tags"]]
    a = posts[(posts.post_type_id == 2) & posts.creation_date.notna()][["parent_id", "creation_date"]]
    m = a.merge(q, left_on="parent_id", right_on="post_id")
    m["tag"] = m.tags.str.replace("><", ",", regex=False).str.replace("<", "").str.replace(">", "").str.split(",")
    m = m.explode("tag")
    m["window_start"] = m.creation_date.dt.floor("D")
    m["window_end"] = m.window_start + pd.Timedelta(days=1)
    want = m.groupby(["window_start", "window_end", "tag"]).size().reset_index(name="answers")
    assert len(want) > 0
    assert_same_rows(got, want)


@pytest.mark.parametrize("compact_every", [50, 1])
def test_stream_expert_map_refresh_matches_batch_table(spark, small, tmp_path, compact_every):
    src = str(tmp_path / "src")
    stash = str(tmp_path / "stash")
    files = {name: split_table(small, name, os.path.join(stash, name), 4)
             for name in ("members", "posts", "geo_replies")}
    os.makedirs(src)
    out = str(tmp_path / "out")
    globs = {name: f"{name}-*.parquet" for name in files}
    for step in (slice(0, 2), slice(2, 4)):
        for name, paths in files.items():
            for p in paths[step]:
                os.rename(p, os.path.join(src, os.path.basename(p)))
        got = S.stream_expert_map_refresh(spark, src, out, globs=globs, max_files_per_trigger=1,
                                          compact_every=compact_every)
    assert_same_rows(got, E.user_location_geo_of(spark, small).toPandas())
    assert os.path.isdir(f"{out}/serving_snapshots") == (compact_every == 1)


def test_compaction_keeps_the_table(spark, small, tmp_path):
    from answerscope.streaming.changes import compact, latest_rows, summed_rows
    from answerscope.streaming.jobs import QUESTION_TAGS_YEAR_SCHEMA, USER_TAG_COUNTS_SCHEMA
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    paths = split_table(small, "posts", str(tmp_path / "stash"), 4)
    os.makedirs(src)
    keys = ["month", "year", "tags_distinct"]
    for i, p in enumerate(paths):
        os.rename(p, os.path.join(src, os.path.basename(p)))
        S.stream_question_tags_year(spark, src, out, glob="*.parquet", max_files_per_trigger=1)
        S.stream_user_tag_counts(spark, src, out + "_c", glob="*.parquet", max_files_per_trigger=1)
        if i == 1:
            table = f"{out}/table"
            compact(spark, table, QUESTION_TAGS_YEAR_SCHEMA,
                    latest_rows(spark, table, QUESTION_TAGS_YEAR_SCHEMA, keys))
            inc = f"{out}_c/increments"
            compact(spark, inc, USER_TAG_COUNTS_SCHEMA,
                    summed_rows(spark, inc, USER_TAG_COUNTS_SCHEMA, ["post_ans_user_id", "tags_distinct"], "total_count"))
    assert_same_rows(latest_rows(spark, f"{out}/table", QUESTION_TAGS_YEAR_SCHEMA, keys),
                     TR.question_tags_year(spark, small, publish=False).toPandas())
    assert_same_rows(summed_rows(spark, f"{out}_c/increments", USER_TAG_COUNTS_SCHEMA,
                                 ["post_ans_user_id", "tags_distinct"], "total_count"),
                     E.user_tag_counts_of(spark, small).toPandas())


def test_runs_compact_once_enough_batches_pile_up(spark, small, tmp_path):
    from answerscope.streaming.changes import pending_batches
    from answerscope.streaming.jobs import COORDINATES_SCHEMA, USER_TAG_COUNTS_SCHEMA
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    posts = split_table(small, "posts", str(tmp_path / "stash"), 3)
    replies = split_table(small, "geo_replies", str(tmp_path / "stash"), 3)
    os.makedirs(src)
    for p in posts + replies:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    counts = S.stream_user_tag_counts(spark, src, out + "_c", glob="posts-*.parquet",
                                      max_files_per_trigger=1, compact_every=2)
    coords = S.stream_geocode_merge(spark, src, out + "_g", glob="geo_replies-*.parquet",
                                    max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(f"{out}_c/increments_snapshots") and os.path.isdir(f"{out}_g/coordinates_snapshots")
    assert pending_batches(spark, f"{out}_c/increments", USER_TAG_COUNTS_SCHEMA) == 0
    assert pending_batches(spark, f"{out}_g/coordinates", COORDINATES_SCHEMA) == 0
    assert_same_rows(counts, E.user_tag_counts_of(spark, small).toPandas())
    assert_same_rows(coords, L.settled_replies_of(spark, small).toPandas())


def test_written_since_reads_batches_not_snapshots(spark, tmp_path):
    from pyspark.sql import types as T

    from answerscope.streaming.changes import compact, latest_rows, written_since, write_batch
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    path = str(tmp_path / "changes")
    # Made-up change batches: batch 0 writes keys 1-3, batch 1 updates key 2.
    write_batch(spark.createDataFrame([(1, 10), (2, 20), (3, 30)], schema), 0, path)
    write_batch(spark.createDataFrame([(2, 21)], schema), 1, path)
    compact(spark, path, schema, latest_rows(spark, path, schema, ["k"]))
    write_batch(spark.createDataFrame([(3, 31)], schema), 2, path)
    assert sorted((r.k, r.v) for r in written_since(spark, path, schema, 1).collect()) == [(2, 21), (3, 31)]
    assert sorted((r.k, r.v) for r in written_since(spark, path, schema, 2).collect()) == [(3, 31)]
    assert sorted(tuple(r) for r in latest_rows(spark, path, schema, ["k"]).collect()) == [(1, 10), (2, 21), (3, 31)]
