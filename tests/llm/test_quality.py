"""Quality rules and the quality classifier on texts made up for the tests and on the tables."""

import math
import re
import unicodedata
from collections import Counter

import pytest

from answerscope.llm.quality_classifier import (RuleEnsemble, classify, document_quality, fit_rules, good_documents,
                                                text_statistics, train_classifier, tree_paths)
from answerscope.llm.quality_rules import accepted_documents, apply_quality_rules, document_rules

CLEAN = " ".join(f"word{i}" for i in range(80))
TEXTS = [None, "", " \n ", "one two three", "a b c a b c", "a a a a", CLEAN, CLEAN + "\n" + CLEAN, CLEAN + " #" * 30,
         "same line\nsame line\n\n\nsame line\nother", "été # 漢字\t| x\x0by " * 30, "x" * 40_000, "w " * 30_000]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rule_counts(spark):
    docs = spark.createDataFrame([(i, text, None, 1) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, failed int")
    found = {r["doc_id"]: r for r in apply_quality_rules(docs).collect()}
    assert {i: tuple(r)[1:7] for i, r in found.items()} == {i: counts(text) for i, text in enumerate(TEXTS)}
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_bad_host_loses_its_documents_and_a_small_one_does_not(spark):
    rows = [("bad", CLEAN if i % 5 == 0 else "short") for i in range(200)]
    rows += [(f"host{i % 20}", CLEAN) for i in range(400)] + [("small", CLEAN), ("small", "short"), ("small", "short")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    kept = {r["doc_id"] for r in apply_quality_rules(docs).where("kept").collect()}
    assert kept == {i for i, (source, text) in enumerate(rows) if source != "bad" and text == CLEAN}
    accepted = accepted_documents(docs)
    assert accepted.columns == docs.columns and {r["doc_id"] for r in accepted.collect()} == kept


def host_verdict(failed_by_host, host):
    """Expected failure rate of ``host`` and whether it stays, from lists of failed (1) and good (0) documents."""
    sizes = {name: len(failed) for name, failed in failed_by_host.items()}
    rates = {name: sum(failed) / len(failed) for name, failed in failed_by_host.items()}
    docs, failed = sum(sizes.values()), sum(map(sum, failed_by_host.values()))
    mean, average = (failed + 1) / (docs + 2), docs / len(sizes)
    spread = sum(sizes[h] * (rates[h] - failed / docs) ** 2 for h in sizes) / docs - mean * (1 - mean) / average
    weight = max(1, min(average, mean * (1 - mean) / spread - 1) if spread > 0 else average)
    rate = (sum(failed_by_host[host]) + mean * weight) / (sizes[host] + weight)
    return rate, rate - 2 * math.sqrt(rate * (1 - rate) / (sizes[host] + weight + 1)) <= 0.5


def test_host_verdicts_match_plain_ones(spark):
    failed = {f"h{i}": [int(k < i * n // 12) for k in range(n)] for i, n in enumerate([3, 40, 8, 100, 2, 60, 9, 30, 55, 20, 7, 90])}
    failed[None] = [1, 1, 0]
    rows = [(source, "short" if bad else CLEAN) for source, documents in failed.items() for bad in documents]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    verdicts = {source: host_verdict(failed, source) for source in failed}
    assert len({kept for _, kept in verdicts.values()}) == 2
    for row in apply_quality_rules(docs).collect():
        source, text = rows[row["doc_id"]]
        assert row["failure_rate"] == pytest.approx(verdicts[source][0])
        assert row["kept"] == (text == CLEAN and verdicts[source][1])


def test_rules_on_the_table(spark, small):
    texts = dict(map(tuple, spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()))
    found = {r["doc_id"]: tuple(r)[1:7] for r in document_rules(spark, small).collect()}
    assert found == {i: counts(text) for i, text in texts.items()}


def test_held_out_accuracy(spark, small):
    scores = document_quality(spark, small)
    labels = spark.read.parquet(f"{small}/labels.parquet")
    judged = scores.join(labels, "doc_id").where("held_out").select("predicted", "quality", "score").toPandas()
    assert len(judged) > 50 and (judged["predicted"] == judged["quality"]).mean() > 0.95
    assert judged["score"].between(0, 1).all()


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, characters = len(words), sum(map(len, words))
    kinds = {"capitals": lambda c: unicodedata.category(c) == "Lu", "digits": "0123456789".__contains__, "marks": "!?".__contains__,
             "stops": ".,;:".__contains__}
    return {"log_words": math.log1p(n), "word_length": characters / max(n, 1), "distinct_words": len(set(words)) / max(n, 1),
            "symbols": sum(c in "#*$%&|<>" for c in text or "") / max(n, 1), "line_words": n / ((text or "").count("\n") + 1),
            **{name: sum(map(kind, text or "")) / max(characters, 1) for name, kind in kinds.items()}}


def test_scores_match_rules_in_plain_python(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = train_classifier(docs, spark.read.parquet(f"{small}/labels.parquet"))
    assert model.rules
    texts = dict(map(tuple, docs.select("doc_id", "text").collect()))
    for row in classify(docs, model).collect():
        found = statistics(texts[row["doc_id"]])
        logit = model.intercept + sum(weight for rule, weight in model.rules if all(
            found[name] > value if above else found[name] <= value for name, above, value in rule))
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_paths_of_a_tree():
    text = """DecisionTree
  If (feature 0 <= 1.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 1.0"""
    low, high = ("log_words", False, 1.5), ("log_words", True, 1.5)
    assert list(tree_paths(text)) == [(low,), (low, ("word_length", False, 2.0)), (low, ("word_length", True, 2.0)), (high,)]


def test_odd_labels_and_texts(spark):
    docs = spark.createDataFrame([(i, text, 0.5) for i, text in enumerate(TEXTS)] + [(None, "x", 0.5)],
                                 "doc_id long, text string, symbols double")
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 0), (2, 7)], "doc_id long, quality int")
    model = train_classifier(docs, labels)
    assert model.rules == () and 0 < classify(docs, model).first()["score"] < 1
    assert classify(docs, model).count() == len(TEXTS) + 1
    assert good_documents(docs, labels).columns == docs.columns
    assert fit_rules(text_statistics(docs.select("text").limit(0)).selectExpr("*", "1 as quality")) == RuleEnsemble(0.0)
