"""Quality rules for documents, and verdicts on whole hosts from how often their documents fail.

A few failed documents say little about a small host, so failure rates are shrunk towards a beta
prior fitted to the rates of all hosts. The host verdicts are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table, small_side, stored
from answerscope.llm.text_columns import bound, count_characters, words_of

WINDOW_WORDS = 3

# A document fails the base rules below so many words, or with so large a share of them repeated.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The other rules: symbols for each 100 words, and repeated lines of all lines with a word.
MAX_SYMBOLS_PERCENT = 10
MAX_REPEATED_LINES_PERCENT = 50

# A host is rejected when most of its documents must be expected to fail, even if its rate is
# so many standard deviations lower than estimated.
MAX_HOST_FAILURE_RATE = 0.5
CERTAINTY = 2.0


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three that the text holds twice or more.

    Each run becomes one number: its hash, with the position in as many low bits as the text
    needs. Sorted, equal runs are neighbours, and the positions of those that have one cover the
    repeated words. The hash keeps 64 bits less those of the position (54 for 1,000 words).
    """
    def positions(words: Column) -> Column:
        bits = F.length(F.bin(F.size(words)))
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1), lambda i: (
            F.call_function("shiftleft", F.xxhash64(*[F.get(words, i - 1 + k) for k in range(WINDOW_WORDS)]), bits)
            .bitwiseOR((i - 1).cast("long"))))

        def repeated(runs: Column) -> Column:
            def twin(run: Column, i: Column) -> Column:
                run = F.call_function("shiftright", run, bits)
                return ((run == F.call_function("shiftright", F.get(runs, i - 1), bits))
                        | (run == F.call_function("shiftright", F.get(runs, i + 1), bits)))

            low = (F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
            return F.sort_array(F.transform(F.filter(runs, twin), lambda run: run.bitwiseAND(low)))

        return bound(F.sort_array(runs), repeated)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.least(
            F.lit(WINDOW_WORDS).cast("long"), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return F.when(F.size(words) > WINDOW_WORDS, bound(bound(words, positions), covered)).otherwise(0).cast("long")


def _line_counts(text: str) -> Column:
    """``(lines, repeated)``: lines with a word, and those equal to an earlier one."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda lines: F.struct(
        F.size(lines).cast("long").alias("lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("repeated")))


def rule_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...)`` after the columns to ``keep``.

    ``base_failed`` and ``failed`` say whether the base rules and any rule reject the document.
    """
    words = bound(words_of("text"), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counts = docs.select(*keep, text.alias("text")).select(
        *keep, words.alias("words"), count_characters("text", "[#*$%&|<>]+").alias("n_symbols"),
        _line_counts("text").alias("lines"))
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return counts.select(
        *keep, "words.n_words", "words.word_chars", "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"), "words.n_repeat_words", F.col("lines.lines").alias("n_lines"),
    ).withColumn("base_failed", base).withColumn("failed", (
        F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col("n_lines"))))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution that the failure rates of ``hosts`` (n_docs, n_failed) come from.

    Fitted by moments, the hosts weighted by their documents and the spread that chance alone
    gives subtracted. Without two hosts, or when their rates differ no more than by chance, the
    prior has the overall rate and the weight of all documents of an average host.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"),
                      F.count(F.lit(1)).alias("hosts"), F.sum(F.col("n_docs") * rate * rate).alias("squares")).first()
    if not total["docs"]:
        return 1.0, 1.0
    mean = (total["failed"] + 1) / (total["docs"] + 2)
    by_chance = mean * (1 - mean) * total["hosts"] / total["docs"]
    spread = total["squares"] / total["docs"] - (total["failed"] / total["docs"]) ** 2 - by_chance
    average = total["docs"] / total["hosts"]
    weight = min(average, mean * (1 - mean) / spread - 1) if spread > 0 else average
    weight = max(weight, 1.0)
    return mean * weight, (1 - mean) * weight


def host_verdicts(statistics: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``(source, failure_rate, host_kept)``, one row per source; null is a source of its own."""
    hosts = stored(statistics.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if("failed").alias("n_failed")), "hosts")
    a, b = beta_prior(hosts)
    rate = F.col("failure_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + a + b + 1))
    return hosts.withColumn("failure_rate", (F.col("n_failed") + a) / (F.col("n_docs") + a + b)).select(
        "source", "failure_rate", (rate - CERTAINTY * deviation <= max_rate).alias("host_kept"))


def _with_host_verdicts(statistics: DataFrame, max_rate: float) -> DataFrame:
    hosts = small_side(stored(host_verdicts(statistics, max_rate), "host_verdicts").withColumnRenamed("source", "host"))
    return statistics.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")


def apply_quality_rules(docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Rule counts and the verdict for each row of ``docs`` (doc_id, source, text).

    ``kept`` is false where the document fails a rule or its host is rejected. A null or
    empty text has no words and fails. Repeated rows are judged alike; other columns are ignored.
    """
    statistics = stored(rule_statistics(docs, "doc_id", "source"), "rule_statistics")
    return _with_host_verdicts(statistics, max_host_failure_rate).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("failed") & F.col("host_kept")).alias("kept"), "failure_rate")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rules applied to the whole ``documents`` table."""
    return apply_quality_rules(read_table(spark, root, "documents"))


def accepted_documents(docs: DataFrame, max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The rows of ``docs`` that ``apply_quality_rules`` keeps."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", "text")
    # The host rates need every document, but only those that pass need their text any longer.
    judged = stored(rule_statistics(rows, "row", "source").select(
        "source", "failed", F.when(~F.col("failed"), F.col("row")).alias("row")), "judged_documents")
    return _with_host_verdicts(judged, max_host_failure_rate).where("not failed and host_kept").select("row.*")
