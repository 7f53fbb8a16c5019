"""Score documents by a stupid-backoff language model counted on all other documents.

The corpus is read once and kept as blocks of word codes. Each block sends its distinct n-grams,
with how often it holds them, to the partition of their hash. There the block counts add up to the
table of all counts, and every block gets back the totals of what it sent. So a frequent n-gram
travels once per block, however often it occurs, and no count table has to fit anywhere whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table, stored
from answerscope.llm.words import ngram_hashes, text_blocks, word_hashes

# Two words of context tell fluent text from common word pairs in a row.
ORDER = 3
BACKOFF = 0.4

BLOCK_WORDS = 1 << 20
# Distinct n-grams that a partition of the count table adds up, more or less.
PARTITION_NGRAMS = 1 << 22
# A hash has so many bits more than it takes to number all n-grams of the corpus. Two of them then meet
# once in 16 million n-grams, however large the corpus is.
SPARE_BITS = 24


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed planes of equal bytes, which take little room when the numbers are sorted or small."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd")
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def word_blocks(docs: DataFrame) -> DataFrame:
    """``(block, doc_ids, lengths, vocabulary, codes)``: documents as numbers into a block's vocabulary."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches):
        first, number = TaskContext.get().partitionId() << 32, 0
        ids, words, lengths = [], [], []

        def block() -> pa.RecordBatch:
            nonlocal number, ids, words, lengths
            vocabulary, codes, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            # Frequent words get small numbers, and equally frequent ones stay in order: both take less room.
            order = np.argsort(-counts, kind="stable")
            vocabulary, codes = vocabulary[order], np.argsort(order)[codes]
            row = [first + number, pa.concat_arrays(ids), np.concatenate(lengths), packed(np.diff(vocabulary, prepend=np.uint64(0))),
                   packed(codes.astype(np.uint32))]
            number, ids, words, lengths = number + 1, [], [], []
            return pa.RecordBatch.from_arrays(
                [pa.array(row[:1]), pa.ListArray.from_arrays(pa.array([0, len(row[1])], pa.int32()), row[1]),
                 pa.array([row[2]], pa.list_(pa.int64())), pa.array(row[3:4], pa.binary()), pa.array(row[4:], pa.binary())],
                names=["block", "doc_ids", "lengths", "vocabulary", "codes"])

        for batch in batches:
            for start, texts in text_blocks(batch.column("text")):
                hashes, bounds = word_hashes(texts)
                ids.append(batch.column("doc_id").slice(start, len(texts)))
                words.append(hashes)
                lengths.append(np.diff(bounds))
                if sum(map(len, words)) >= BLOCK_WORDS:
                    yield block()
        if ids:
            yield block()

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"block long, doc_ids array<{id_type}>, lengths array<long>, vocabulary binary, codes binary")


def _hash_bits(n_words: int, order: int) -> int:
    return min(64, (order * n_words).bit_length() + SPARE_BITS)


def _block_ngrams(words: np.ndarray, lengths: np.ndarray, order: int, hash_bits: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each word; 0 where the
    document has too few words before it."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ngrams = []
    for n in range(1, order + 1):
        ending = np.zeros(len(words), np.uint64)
        ending[n - 1:] = ngram_hashes(words, n) >> np.uint64(64 - hash_bits)
        ending[place < n - 1] = 0
        ngrams.append(ending)
    return ngrams


def _words(vocabulary: bytes, codes: bytes) -> np.ndarray:
    return np.cumsum(unpacked(vocabulary, np.uint64))[unpacked(codes, np.uint32)]


def ngram_totals(blocks: DataFrame, order: int, n_words: int) -> DataFrame:
    """``(block, part, totals)``: how often the corpus holds each distinct n-gram of a block.

    The n-grams of a block are sorted by hash; ``part`` numbers the ranges of hashes that the
    table is partitioned by, and ``totals`` follows their order.
    """
    hash_bits = _hash_bits(n_words, order)
    bits = max(1, (order * n_words // PARTITION_NGRAMS).bit_length())

    def requests(batches):
        for batch in batches:
            for block, lengths, vocabulary, codes in zip(*(batch.column(i).to_pylist() for i in range(4))):
                ngrams = _block_ngrams(_words(vocabulary, codes), np.array(lengths, np.int64), order, hash_bits)
                keys, counts = np.unique(np.concatenate(ngrams), return_counts=True)
                parts = (keys >> np.uint64(hash_bits - bits)).astype(np.int64)
                edges = np.flatnonzero(np.diff(parts, prepend=-1)).tolist() + [len(keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * (len(edges) - 1), pa.int64()), pa.array(parts[edges[:-1]]),
                     pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(edges, edges[1:])], pa.binary()),
                     pa.array([packed(counts[a:b].astype(np.uint32)) for a, b in zip(edges, edges[1:])], pa.binary())],
                    names=["block", "part", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, np.uint64)) for x in table["keys"].to_pylist()]
        counts = np.concatenate([unpacked(x, np.uint32) for x in table["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.uint64)[place]
        ends = np.cumsum([len(x) for x in keys])
        return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array(
            [packed(x) for x in np.split(totals, ends[:-1])], pa.binary())})

    return (blocks.select("block", "lengths", "vocabulary", "codes")
            .mapInArrow(requests, "block long, part long, keys binary, counts binary")
            .groupBy("part").applyInArrow(add_up, "block long, part long, totals binary"))


def _scores(ngrams: list[np.ndarray], lengths: np.ndarray, totals: np.ndarray, n_words: int) -> np.ndarray:
    """The mean base-10 logarithm of the words' scores, for each document of a block.

    ``totals`` follows the order of the block's distinct n-grams.
    """
    document = np.repeat(np.arange(len(lengths)), lengths)
    # Sorted once, equal n-grams lie together, and among them those of the same document.
    endings = np.concatenate(ngrams)
    order = np.argsort(endings, kind="stable")
    ordered, holder = endings[order], np.concatenate([document + n * len(lengths) for n in range(len(ngrams))])[order]
    new = np.ones(len(order), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    runs = new.copy()
    runs[1:] |= holder[1:] != holder[:-1]
    own = np.diff(np.flatnonzero(runs), append=len(order))
    # What the document itself holds does not count in its favour.
    left = np.empty(len(order), np.int64)
    left[order] = np.repeat(totals[np.cumsum(new)[runs] - 1].astype(np.int64) - own, own)
    left[endings == 0] = 0
    others = np.split(left, len(ngrams))
    rest = np.maximum(n_words - lengths[document], 1)
    # A word that no other document holds scores as if one did.
    score = np.maximum(others[0], 1) / rest * BACKOFF ** (len(ngrams) - 1)
    for n in range(1, len(ngrams)):
        context = np.roll(others[n - 1], 1)
        seen = others[n] > 0
        score[seen] = others[n][seen] / np.maximum(context[seen], others[n][seen]) * BACKOFF ** (len(ngrams) - 1 - n)
    sums = np.bincount(document, weights=np.log10(score), minlength=len(lengths))
    return np.divide(sums, lengths, out=np.full(len(lengths), np.nan), where=lengths > 0)


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``(doc_id, n_words, score)`` for each row of ``docs`` (doc_id, text).

    ``score`` is the mean base-10 logarithm of the words' stupid-backoff scores: the count of the
    longest known n-gram that ends at the word over that of its context, times 0.4 for each word
    that had to be left off. Counts are those of all other rows, so copies support each other. A null text or
    one without words has a null score. Repeated rows are rows of their own; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(word_blocks(docs), "word_blocks")
    n_words = blocks.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        lengths = np.array(block["lengths"][0].as_py(), np.int64)
        ngrams = _block_ngrams(_words(block["vocabulary"][0].as_py(), block["codes"][0].as_py()), lengths, order,
                               _hash_bits(n_words, order))
        answers = answers.sort_by("part")["totals"].to_pylist()
        totals = np.concatenate([np.empty(0, np.uint64), *(unpacked(x, np.uint64) for x in answers)])
        scores = _scores(ngrams, lengths, totals, n_words)
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "n_words": pa.array(lengths),
                         "score": pa.array(scores, from_pandas=True)})

    totals = ngram_totals(blocks, order, n_words)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_words long, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table scored by its own n-gram counts."""
    return score_documents(read_table(spark, root, "documents"))
