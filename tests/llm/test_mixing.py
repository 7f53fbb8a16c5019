"""Source mixing: targets by a plain loop, and what the mix takes of them."""

from collections import defaultdict

import pytest

from answerscope.llm.mixing import document_mix, mix_sources, mixed_documents


def fill(sizes, weights=(5, 2, 1), copies=3):
    """Share all words by weight; cut sources at their limit and share the excess again."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(copies * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full)
        targets = {s: copies * sizes[s] if s in full else rest * w / open_ for s, w in weight.items()}
        over = {s for s in sizes if s not in full and targets[s] > copies * sizes[s]}
        if not over:
            return targets
        full |= over


def check(rows, sizes_of, largest):
    by_source = defaultdict(int)
    for doc_id, size, *_ in rows:
        by_source[sizes_of[doc_id][0]] += size
    targets, taken = fill(by_source), defaultdict(int)
    for doc_id, size, source_size, target, took in rows:
        source, words = sizes_of[doc_id]
        assert (size, source_size) == (words, by_source[source]) and target == pytest.approx(targets[source])
        assert took in {k * size for k in range(4)}
        taken[source] += took
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1


def test_made_up_sources(spark):
    rows = [(i, ["b", "a", None, "é", "Z", "tiny"][i % 6 if i % 37 else 5] if i % 3 else "a", "w " * (i * 7 % 90))
            for i in range(900)] + [(900, "tiny", None), (901, "void", ""), (902, "one", "x y z")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, source string, text string, size int")
    sizes = {i: (source, len((text or "").split())) for i, source, text in rows}
    largest = defaultdict(int)
    for source, size in sizes.values():
        largest[source] = max(largest[source], size)
    result = sorted(map(tuple, mix_sources(docs).collect()))
    check(result, sizes, largest)
    assert result == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("source = 'void'")).select("taken").collect() == [(0,)]
    mixed = mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    times = dict(map(tuple, mixed.groupBy("doc_id").count().collect()))
    assert times == {r[0]: r[4] // r[1] for r in result if r[4]}


def test_repeated_rows_and_no_ids(spark):
    docs = spark.createDataFrame([(None, "a", "x y")] * 4 + [(1, "b", "z " * 40)] * 2, "doc_id long, source string, text string")
    assert mix_sources(docs).count() == 6


def test_whole_table(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "source", "text").collect()
    sizes = {i: (source, len((text or "").encode().split())) for i, source, text in rows}
    largest = defaultdict(int)
    for source, size in sizes.values():
        largest[source] = max(largest[source], size)
    check(list(map(tuple, document_mix(spark, small).collect())), sizes, largest)
