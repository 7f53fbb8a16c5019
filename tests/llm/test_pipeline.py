"""The corpus pipeline over the documents with copies, bad and empty texts planted among them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, small, tmp_path_factory):
    """A folder of tables, and the ids of planted copies by the text that they copy."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    fluent = (docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where("n_chars between 2000 and 6000 and lang = 'en'")
              .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1").orderBy("doc_id").limit(5).collect())
    copies, rows = {}, []
    for i, row in enumerate(fluent):
        near = row["text"].replace(" ", "  ", 3) + f" copy {i}"
        copies[row["doc_id"]] = [10**6 + 10 * i, 10**6 + 10 * i + 1]
        rows += [(copies[row["doc_id"]][0], row["text"]), (copies[row["doc_id"]][1], near)]
    # Made-up texts that nobody wants to train on.
    bad = [None, "", "buy now", "click here " * 200, "§$%&# " * 300]
    rows += [(2 * 10**6 + i, text) for i, text in enumerate(bad)]
    planted = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("planted.example").alias("source"), F.length("text").cast("long").alias("n_chars"))
    root = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(planted).write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    return root, copies


def test_one_of_each_group_of_copies_and_nothing_bad(spark, corpus):
    root, copies = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns
        before, kept = kept, {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept <= before and len(kept) > 0.6 * len(before), name
    assert not any(doc_id >= 2 * 10**6 for doc_id in kept)
    for doc_id, others in copies.items():
        assert len({doc_id, *others} & kept) <= 1


def test_run_packs_all_that_is_left(spark, corpus):
    root, copies = corpus
    pieces = corpus_pipeline.run(spark, root)
    found = {r["doc_id"]: r for r in pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("packed")).collect()}
    assert len(found) > 300 and all(r["packed"] % r["doc_tokens"] == 0 for r in found.values())
    assert sum(bool({doc_id, *others} & found.keys()) for doc_id, others in copies.items()) >= 3
    assert all(len({doc_id, *others} & found.keys()) <= 1 for doc_id, others in copies.items())


def test_no_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
