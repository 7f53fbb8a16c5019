"""Similar users against all pairs."""

import numpy as np
import pytest

from answerscope.operators import neighbours
from answerscope.plans import experts
from conftest import most_rows


def check(counts, rows, k, share):
    """``rows`` against the exact result for ``counts`` of (user, feature, n)."""
    users, features = ({value: i for i, value in enumerate(sorted({row[c] for row in counts}))} for c in (0, 1))
    matrix = np.zeros((len(users), len(features)))
    for user, feature, n in counts:
        matrix[users[user], features[feature]] = n
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, 0)
    exact = -np.sort(-similarity, axis=1)[:, :k]
    found = {(r.user_id, r.rank): r for r in rows}
    assert len(found) == len(rows) == len({(r.user_id, r.similar_user_id) for r in rows})
    assert all(r.user_id != r.similar_user_id for r in rows)
    assert all(r.similarity == pytest.approx(similarity[users[r.user_id], users[r.similar_user_id]]) for r in rows)
    good = [(user, rank + 1) in found and found[user, rank + 1].similarity >= exact[i, rank] - 0.01
            for user, i in users.items() for rank in range(k) if exact[i, rank] > 1e-9]
    assert len(rows) <= len(good) and np.mean(good) >= share


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_whole_table(spark, request, scale):
    root = request.getfixturevalue(scale)
    counts = [(r.user_id, r.tags_distinct, r.total_count) for r in experts.user_location_geo_of(spark, root).collect()]
    check(counts, experts.similar_experts(spark, root).collect(), 10, 0.999)


def test_many_blocks_and_a_tag_of_a_third(spark):
    rng = np.random.default_rng(2)
    counts = [(user, "python", int(rng.integers(1, 4))) for user in range(900)]
    for user in range(900, 2500):
        field = rng.integers(40)
        tags = {f"{field}-{tag}" for tag in rng.integers(8, size=rng.integers(1, 6))} | ({"python"} if rng.random() < .3 else set())
        counts += [(user, tag, int(rng.integers(1, 30))) for tag in tags]
    table = spark.createDataFrame(counts, "user_id long, feature string, n long")
    check(counts, neighbours.similar_users(table.repartition(5), 5).collect(), 5, 0.95)


def test_few_users(spark):
    table = spark.createDataFrame([(1, "a", 2), (2, "a", 4), (3, "b", 1)], "user_id long, feature string, n long")
    assert sorted(map(tuple, neighbours.similar_users(table, 3).collect())) == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert neighbours.similar_users(table.limit(0), 3).count() == 0


def test_few_rows_move_between_tasks(spark):
    profiles = spark.range(3000).selectExpr("cast(id AS string) AS profile", "array(cast(id % 7 AS string), cast(7 + id % 11 AS string)) AS features",
                                            "array(1D, 1D + id) AS weights")
    assert most_rows(neighbours.similar_profiles(profiles, 1), "ShuffleExchange", "shuffleRecordsWritten") <= 8 * 3000
