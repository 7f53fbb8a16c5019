"""Backoff scores against counts kept in Python dictionaries."""

import math
import random
from collections import Counter

import pytest

from answerscope.llm import lm_scoring


def expected(texts, order):
    words = [(text or "").lower().split() for text in texts]

    def grams(document):
        return Counter(tuple(document[i:i + n]) for n in range(1, order + 1) for i in range(len(document) - n + 1))

    total, size = Counter(), sum(map(len, words))
    for document in words:
        total.update(grams(document))
    results = []
    for document in words:
        own, score = grams(document), 0.0
        for i in range(len(document)):
            for n in range(order, 0, -1):
                gram = tuple(document[max(0, i - n + 1):i + 1])
                seen = total[gram] - own[gram] if len(gram) == n else 0
                if n == 1:
                    part = max(seen, 1) / max(size - len(document), 1)
                elif seen:
                    part = seen / (total[gram[:-1]] - own[gram[:-1]])
                else:
                    continue
                score += math.log10(part * 0.4 ** (order - n))
                break
        results.append((len(document), score / len(document) if document else None))
    return results


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "PARTITION_NGRAMS", 500)
    rng = random.Random(order)
    texts = [None, "", "  ", "alone", "The the THE"] + [
        " ".join(rng.choices(["a", "b", "c", "d", "é", "Rare%d" % i], [9, 5, 3, 2, 2, 1], k=rng.randrange(60)))
        for i in range(80)]
    texts += [texts[9]] * 3
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, block int")
    found = {r["doc_id"]: (r["n_words"], r["score"]) for r in lm_scoring.score_documents(docs.repartition(4), order).collect()}
    for i, (n_words, score) in enumerate(expected(texts, order)):
        assert found[i] == (n_words, score if score is None else pytest.approx(score)), texts[i]
    assert lm_scoring.score_documents(docs.limit(0), order).count() == 0


def test_whole_table(spark, small):
    texts = dict(map(tuple, spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()))
    found = {r["doc_id"]: r["score"] for r in lm_scoring.document_scores(spark, small).collect()}
    plain = dict(zip(texts, expected(texts.values(), 3)))
    assert found.keys() == texts.keys()
    ascii_only = [i for i, text in texts.items() if text and text.isascii()]
    assert ascii_only and all(found[i] == pytest.approx(plain[i][1], abs=0.02) for i in ascii_only)


def test_scrambled_word_pairs_score_below_fluent_text(spark):
    # "a b" and "b c" are as common as "b d", but "a b d" never occurs elsewhere.
    texts = ["a b c"] * 20 + ["e b d"] * 20 + ["a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in lm_scoring.score_documents(docs).collect()}
    assert scores[40] < scores[0] - 0.1
