"""A quality classifier made of few readable rules over text statistics.

Shallow trees are grown on labelled documents. Each path from a root to a node is a rule, such as
"few symbols per word and long lines". A logistic regression with a lasso penalty keeps the
rules worth a weight, and the kept rules become one Spark column, so whole corpora are scored
without leaving the query plan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table, stored
from answerscope.llm.text_columns import bound, count_characters, words_of

# Labelled documents that a classifier learns from at most, those of the smallest id hashes.
MAX_TRAINING_ROWS = 20_000

TREES = 20
TREE_DEPTH = 3
LASSO_PENALTY = 0.001

STATISTICS = ("log_words", "word_length", "distinct_words", "symbols", "capitals", "digits", "marks", "stops",
              "line_words")

# One condition of a rule: a statistic, whether it must lie above the value, and the value.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a text's log-odds are the intercept plus the weights of the rules it meets."""

    intercept: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self) -> Column:
        """The probability of good quality, over the columns of ``text_statistics``."""
        odds = F.lit(self.intercept)
        for conditions, weight in self.rules:
            odds = odds + F.when(meets(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def meets(conditions: Sequence[Condition]) -> Column:
    met = F.lit(True)
    for name, above, value in conditions:
        met = met & (F.col(name) > value if above else F.col(name) <= value)
    return met


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by the ``STATISTICS`` of the whole text; all 0 without words."""
    kept = [F.col(name) for name in docs.columns if name != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = bound(words_of("text"), lambda words: F.struct(
        F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("characters"),
        F.size(F.array_distinct(words)).alias("distinct")))
    counts = docs.select(*kept, text.alias("text")).select(
        *kept, words.alias("words"), count_characters("text", "\n+").alias("breaks"),
        *[count_characters("text", pattern).alias(name) for name, pattern in (
            ("symbols", r"[#*$%&|<>]+"), ("capitals", r"\p{Lu}+"), ("digits", r"[0-9]+"), ("marks", r"[!?]+"),
            ("stops", r"[.,;:]+"))])

    def share(count: str | Column, of: str) -> Column:
        return F.coalesce(F.try_divide(F.col(count) if isinstance(count, str) else count, F.col(of)), F.lit(0.0))

    return counts.select(
        *kept, F.log1p("words.n").alias("log_words"), share("words.characters", "words.n").alias("word_length"),
        share("words.distinct", "words.n").alias("distinct_words"), share("symbols", "words.n").alias("symbols"),
        *[share(name, "words.characters").alias(name) for name in ("capitals", "digits", "marks", "stops")],
        (F.col("words.n") / (F.col("breaks") + 1)).alias("line_words"))


def tree_paths(description: str) -> Iterator[tuple[Condition, ...]]:
    """The conditions on the way to every node below the root, from a tree's ``toDebugString``."""
    path: list[Condition] = []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            indent, _, feature, sign, value = found.groups()
            path = path[:len(indent) - 2] + [(STATISTICS[int(feature)], sign == ">", float(value))]
            yield tuple(path)


def _simplified(path: Sequence[Condition]) -> tuple[Condition, ...]:
    """One condition for each statistic and direction: the strictest."""
    strictest: dict[tuple[str, bool], float] = {}
    for name, above, value in path:
        known = strictest.get((name, above), value)
        strictest[name, above] = max(known, value) if above else min(known, value)
    return tuple(sorted((*key, value) for key, value in strictest.items()))


def fit_rules(training: DataFrame) -> RuleEnsemble:
    """Fit the ensemble to rows of ``STATISTICS`` and a ``quality`` of 0 or 1.

    Rows of one class only, or none, give a constant score: the share of good rows, with one good
    and one bad row added.
    """
    good, total = training.agg(F.coalesce(F.sum("quality"), F.lit(0)), F.count(F.lit(1))).first()
    if good in (0, total):
        return RuleEnsemble(math.log((good + 1) / (total - good + 1)))
    label = F.col("quality").cast("double").alias("label")
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(training).select(
        label, "features", *STATISTICS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=1).fit(rows)
    rules = sorted({_simplified(path) for tree in forest.trees for path in tree_paths(tree.toDebugString)})
    if not rules:
        return RuleEnsemble(math.log(good / (total - good)))
    names = [f"rule_{i}" for i in range(len(rules))]
    met = VectorAssembler(inputCols=names, outputCol="features").transform(
        training.select(label, *[meets(rule).cast("double").alias(name) for rule, name in zip(rules, names)]))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=LASSO_PENALTY, standardization=False, maxIter=50).fit(
        met.select("label", "features").coalesce(1).cache())
    weights = fitted.coefficients.toArray().tolist()
    return RuleEnsemble(float(fitted.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Documents kept from training: a third of all, by the CRC-32 of the id's digits."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from the ``labels`` (doc_id, quality) of documents that are not held out.

    Labels other than 0 and 1 are ignored. At most ``max_rows`` labels are used.
    """
    chosen = stored(labels.where(~held_out() & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
                    .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows),
                    "training_labels")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rules(stored(text_statistics(texts).drop("doc_id"), "training_rows"))


def classify(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs`` (doc_id, text).

    ``score`` is the probability of good quality and ``predicted`` is 1 from 0.5. A null text is
    scored like an empty one; repeated rows are scored alike; other columns are ignored.
    """
    return text_statistics(docs.select("doc_id", "text")).select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table by a classifier trained on ``labels``."""
    docs = read_table(spark, root, "documents")
    return classify(docs, train_classifier(docs, read_table(spark, root, "labels")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on them and ``labels`` accepts."""
    model = train_classifier(docs, labels)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return text_statistics(rows).where(model.score() >= 0.5).select("row.*")
