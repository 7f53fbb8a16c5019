"""Proofs of rows against trees built in plain Python."""

import hashlib

import pytest

from answerscope.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The top of ``leaves`` and, for each of them, the siblings before and after on the way up."""
    paths, nodes, members = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            for leaf in below:
                paths[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        members = [sum(members[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """``{(group, key): (subroot, root, path)}`` for rows ``(group, key, digest)``."""
    groups = sorted({row[0] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for group in groups:
        leaves = sorted(row[1:] for row in rows if row[0] == group)
        trees.append((leaves, *tree([digest for _, digest in leaves])))
    root, above = tree([top for _, top, _ in trees])
    return {(group, key): (top, root, path + upper) for group, (leaves, top, paths), upper in zip(groups, trees, above)
            for (key, _), path in zip(leaves, paths)}


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "é": 8, "b": 1, "Z": 73}, {f"g{i}": i % 3 + 1 for i in range(70)}])
def test_paths_lead_to_the_root(spark, sizes):
    rows = [(group, key, sha(f"{group} {key}")) for group, size in sizes.items() for key in range(size)]
    nodes = spark.createDataFrame([(*row, 1, "x") for row in rows[::-1]], "group string, key long, digest string, place int, path string")
    want = expected(rows)
    found = manifest.with_proofs(nodes.repartition(3), "group", "key", "digest").withColumn("folded", manifest.folded("digest", "path"))
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        path = [tuple(run) for run in row["path"]]
        assert (row["subroot"], row["root"], path) == want[row["group"], row["key"]]
        assert row["folded"] == row["root"] and row["place"] == 1


def test_changed_lost_repeated_and_null_rows(spark):
    rows = [(1, "en", "Text"), (2, "en", None), (3, None, "é"), (3, None, "é"), (None, "en", ""), (4, "de", "lost"), (5, "de", "old")]
    schema = "id int, lang string, text string"
    received = [row if row[0] != 5 else (5, "de", "new") for row in rows if row[0] != 4]
    result = manifest.verified_copy(spark.createDataFrame(rows, schema), spark.createDataFrame(received, schema), "lang", "id",
                                    ["id", "lang", "text"]).collect()
    assert len(result) == len(rows) and len({row["root"] for row in result}) == 1
    by_id = {row["id"]: row for row in result}
    assert {key for key, row in by_id.items() if not row["verified"]} == {4, 5}
    assert by_id[4]["folded_root"] is None and by_id[5]["folded_root"] not in (None, by_id[5]["root"])
    assert by_id[2]["leaf"] == sha("1:22:en-") and by_id[3]["leaf"] == sha("1:3-2:é")
    empty = spark.createDataFrame([], schema)
    assert manifest.verified_copy(empty, empty, "lang", "id", ["id"]).count() == 0
