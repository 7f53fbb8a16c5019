"""Repeated passages against a set of all passages of 100 bytes seen so far."""

import hashlib
import random

import pytest

from answerscope.llm import repeated_passages


def expected(texts):
    """``(size, removed, runs, kept)`` for texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"x" * 100
            seen.add(data[i:i + 100])
        kept = bytes(byte for byte, gone in zip(data, covered) if not gone)
        results.append((len(data), len(data) - len(kept), (b"\0" + covered).count(b"\0x"), kept))
    return results


def results(docs):
    rows = repeated_passages.without_repeats(docs).collect()
    return {r["doc_id"]: (r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["removed"]), bytes(r["kept"])) for r in rows}


@pytest.mark.parametrize("phrases", [1 << 14, 3])
def test_matches_a_set_of_all_passages(spark, monkeypatch, phrases):
    monkeypatch.setattr(repeated_passages, "PHRASES", phrases)
    rng = random.Random(phrases)
    words = ["".join(rng.choices("abcdefghé", k=rng.randrange(2, 9))) for _ in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(10, 60))) for _ in range(12)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, passages[0], passages[0]]
    texts += [" ".join(rng.choice(passages) if rng.random() < .4 else " ".join(rng.choices(words, k=rng.randrange(30)))
                       for _ in range(rng.randrange(8))) for _ in range(120)]
    texts.append(" ".join(rng.choices(words, k=60_000)) + texts[-1])
    rows = [(i - 3, text, "a", 0) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, trigger string, start int")
    found = results(docs.repartition(5))
    for i, want in enumerate(expected(texts)):
        assert found[i - 3] == want, texts[i]


def test_null_and_repeated_ids(spark):
    text, other = "".join(map(str, range(100))), "".join(map(str, range(500, 600)))
    rows = [(None, text), (1, text), (2, other), (2, other), (3, "new " + other)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in repeated_passages.without_repeats(docs).collect()]
    assert sorted(kept, key=str) == [(1, ""), (2, other), (2, other), (3, "new "), (None, text)]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0


def test_whole_table(spark, small):
    texts = sorted(map(tuple, spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.document_repeats(spark, small).collect()}
    for (doc_id, _), (*sizes, kept) in zip(texts, expected(text for _, text in texts)):
        assert found.pop(doc_id) == (*sizes, hashlib.sha256(kept).hexdigest())
    assert not found
