"""The serving tables built from raw dump lines, against a plain reading of the same lines."""

import pytest

from answerscope.operators.graph import pagerank
from answerscope.plans.experts import user_location_geo
from answerscope.streaming import jobs as streams


def tags_of(row):
    return [] if row.get("Tags") is None else row["Tags"].strip("<>").split("><")


def test_pagerank_converges_or_raises(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 2, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError, match="no convergence"):
        pagerank(edges, max_iterations=3)


def test_expert_map_recovers_from_a_stop_before_the_serving_write(spark, tiny, tmp_path, monkeypatch):
    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(streams, "upsert_snapshot", stop)
        with pytest.raises(KeyboardInterrupt):
            streams.stream_expert_map_refresh(spark, tiny, str(tmp_path / "map"))
    found = streams.stream_expert_map_refresh(spark, tiny, str(tmp_path / "map"))
    expected = user_location_geo(spark, tiny).select(*found.columns)
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
