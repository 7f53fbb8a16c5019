"""The Jaccard join against all pairs compared in plain Python."""

import itertools
import random

import pytest

from answerscope.llm.components import connected_components
from answerscope.llm.jaccard import document_components, near_duplicate_groups, one_per_group



def shingles(text):
    words = (text or "").encode().translate(bytes.maketrans(
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Row number -> (set size, smallest id linked to it)."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        small, large = sorted((len(sets[i]), len(sets[j])))
        if small and 100 * small >= 75 * large:
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (small + large - both):
                root[find(i)] = find(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted(((rows[i][0], len(sets[i]), lowest.get(find(i))) for i in range(len(rows))), key=str)


def results(df):
    return sorted(map(tuple, df.select("doc_id", "n_shingles", "component_id").collect()), key=str)


def near_copies(rng, vocabulary, base, count, edits):
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        yield " ".join(words)


def test_matches_all_pairs_on_made_up_groups(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \t\n", "one", "ONE", "One two", "one  two\n", "Été noir", "été noir",
             "a b c d e", "A b\tc d e", "x" * 50_000]
    for _ in range(6):
        texts += near_copies(rng, vocabulary, rng.choices(vocabulary, k=rng.randrange(20, 200)), 12, 12)
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=40)) for _ in range(25)]
    texts += near_copies(rng, vocabulary, rng.choices(vocabulary, k=120), 60, 16)
    texts += [texts[-1]] * 20
    rows = [(i, text) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    rows += [rows[3], (None, texts[-1]), (None, "nothing like it anywhere else here")]
    # A column named like one that the join makes must not disturb it.
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, set_key string")
    assert results(near_duplicate_groups(docs.repartition(5))) == brute_force(rows)


def test_matches_all_pairs_on_the_documents_table(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    assert results(document_components(spark, small)) == brute_force(rows)


def test_empty_table(spark):
    assert results(near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string"))) == []


def test_one_row_of_each_group_stays(spark):
    text = "the same seven words in every copy"
    docs = spark.createDataFrame(
        [(3, text, "a"), (2, text.upper(), "b"), (2, text.upper(), "b"), (5, None, "c"), (None, "", "d"), (7, "", "e")],
        "doc_id long, text string, source string")
    kept = one_per_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted(
        [(2, text.upper(), "b"), (5, None, "c"), (None, "", "d"), (7, "", "e")], key=str)


@pytest.mark.parametrize("edges,expected", [
    ([], {}),
    ([(i, i + 1) for i in range(50)] + [(100, 101), (None, 3), (7, 7)], {**{i: 0 for i in range(51)}, 100: 100, 101: 100}),
])
def test_components(spark, edges, expected):
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == expected
