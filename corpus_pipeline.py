"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, root)``, works on all that the stage before it kept, and returns
documents with the same columns; the last one returns the pieces of the packed sequences.
``root`` is the folder of the tables, of which the first stage reads ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerscope.llm.jaccard import one_per_group
from answerscope.llm.mixing import mixed_documents
from answerscope.llm.packing import packed_pieces
from answerscope.llm.quality_classifier import good_documents
from answerscope.llm.quality_rules import accepted_documents
from answerscope.llm.storage import read_table, stored


def quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels takes for bad."""
    return good_documents(docs, read_table(spark, root, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of hosts where most fail."""
    return accepted_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(spark, docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring the sources to their target shares; a document may come up to three times."""
    return mixed_documents(spark, docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
