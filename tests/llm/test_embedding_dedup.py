"""Near-duplicate vectors against all cosines computed with numpy."""

import numpy as np

from answerscope.llm.embedding_dedup import CapFilters, embedding_duplicates, near_duplicate_vectors


def brute_force(rows, min_cosine=0.93):
    usable = [i for i, (_, v, label) in enumerate(rows)
              if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in usable:
        for j in usable:
            if i < j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                x, y = np.array(rows[i][1], float), np.array(rows[j][1], float)
                if x @ y >= min_cosine * np.linalg.norm(x) * np.linalg.norm(y):
                    links[i] += 1
                    links[j] += 1
                    root[find(i)] = find(j)
    lowest = {}
    for i, row in enumerate(rows):
        lowest[find(i)] = min(lowest.get(find(i), row[0]), row[0])
    return sorted((row[0], links[i], lowest[find(i)], row[0] == lowest[find(i)]) for i, row in enumerate(rows))


def test_matches_all_pairs_on_the_table(spark, small):
    rows = [(r["vec_id"], r["embedding"], r["label"])
            for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_duplicates(spark, small).collect())) == brute_force(rows)


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal(16)
    rows = [(i, (base + rng.standard_normal(16) * 0.1).tolist(), 1) for i in range(40)]
    rows += [(40, rows[0][1], 1), (41, rows[0][1], 1), (42, rows[0][1], 2), (43, rows[0][1], None), (44, None, 1),
             (45, [0.0] * 16, 1), (46, [None] + [1.0] * 15, 1), (47, [float("nan")] * 16, 1),
             (48, [float("inf")] * 16, 1), (49, [], 1), (50, [1.0, 2.0], 1), (51, [1.0, 2.1], 1), (52, [3.0], 1),
             (53, (-base).tolist(), 1), (54, (base * 1e6).tolist(), 1)]
    df = spark.createDataFrame([(*row, 5) for row in rows], "vec_id long, embedding array<double>, label int, key int")
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == brute_force(rows)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_pairs_at_the_threshold_share_a_filter():
    rng = np.random.default_rng(11)
    for dims, n_vectors in ((64, 10_000), (64, 5_000_000), (256, 100_000)):
        pairs = [np.linalg.qr(rng.standard_normal((dims, 2)))[0].T for _ in range(400)]
        filters, found = CapFilters(dims, n_vectors), []
        for side in (np.stack([x for x, _ in pairs]),
                     np.stack([0.93 * x + (1 - 0.93**2) ** 0.5 * y for x, y in pairs])):
            found.append(set(zip(*(a.tolist() for a in filters.passed(side)))))
        assert len({row for row, _ in found[0] & found[1]}) >= 0.98 * len(pairs)


def test_close_vectors_with_one_dominant_dimension_share_a_filter():
    rng = np.random.default_rng(12)
    for dims, n_vectors in ((64, 2_000), (64, 1_000_000), (3, 2_000)):
        x = rng.standard_normal((400, dims)) * 0.03
        x[:, 0] = 1
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y = rng.standard_normal((400, dims))
        y -= (x * y).sum(axis=1, keepdims=True) * x
        y = 0.93 * x + (1 - 0.93**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
        filters = CapFilters(dims, n_vectors)
        found = [set(zip(*(a.tolist() for a in filters.passed(side)))) for side in (x, y)]
        assert len({row for row, _ in found[0] & found[1]}) >= 0.98 * len(x)
