"""Find every passage of 100 bytes that occurs earlier in the corpus, and cut it out of the texts.

Sorting all suffixes of a large corpus is out of reach, so the texts are parsed first. A trigger is
the run of 16 bytes with the lowest hash among those of a passage; the passages that follow each
other with the same trigger form a phrase. Equal passages have equal triggers, wherever they stand.

The corpus is then a dictionary of distinct phrases and a parse that says where each of them occurs.
A phrase that occurs earlier is a copy as a whole, and a phrase whose trigger no other phrase has
is new as a whole. What is left, mostly the edges of copies, goes into suffix arrays: the suffixes
of the phrases that share triggers are sorted with ties in corpus order, so that each passage stands
right behind its earlier occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table, stored
from answerscope.llm.words import mix

PASSAGE = 100
TRIGGER = 16
# Bytes that are hashed at once.
PIECE = 1 << 18
# Phrases in one suffix array, about 80 MB with their suffixes.
PHRASES = 1 << 14

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(3)).integers(0, 2**64, 256, dtype=np.uint64)


def run_hashes(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each length, the hash of every run of that many bytes."""
    runs: list = [None] * len(lengths)
    doubled, size = _BYTES[data], 1
    while True:
        for k, length in enumerate(lengths):
            before = length & (size - 1)
            if length & size:
                count = max(0, len(data) - before - size + 1)
                runs[k] = mix(runs[k][:count] * _MULTIPLIER + doubled[before:][:count]) if before else doubled
        if 2 * size > max(lengths):
            return runs
        doubled = mix(doubled[:-size] * _MULTIPLIER + doubled[size:])
        size *= 2


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the lowest hash in every run of ``width`` hashes, the first one of equals."""
    place = np.uint64((1 << 20) - 1)
    lowest, size = hashes & ~place | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= width:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    count = len(hashes) - width + 1
    return (np.minimum(lowest[:count], lowest[width - size:][:count]) & place).astype(np.int64)


def text_phrases(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, start, count, trigger, content)`` of the phrases of the texts between ``offsets``.

    A phrase covers ``count`` passages, the first of which begins at ``start`` in its text.
    """
    for at in range(0, len(data) - PASSAGE + 1, PIECE):
        triggers, passages = run_hashes(data[at:at + PIECE + PASSAGE - 1], [TRIGGER, PASSAGE])
        lowest = _lowest(triggers, PASSAGE - TRIGGER + 1)
        begin = at + np.arange(len(passages))
        text = np.searchsorted(offsets, begin, side="right") - 1
        inside = np.flatnonzero(begin + PASSAGE <= offsets[text + 1])
        if not len(inside):
            continue
        text, lowest = text[inside], lowest[inside]
        first = np.flatnonzero(np.diff(lowest, prepend=-1) | np.diff(text, prepend=-1))
        count = np.diff(first, append=len(inside))
        content = mix(passages[inside[first]] * _MULTIPLIER + passages[inside[first + count - 1]] + count.astype(np.uint64))
        yield text[first], begin[inside[first]] - offsets[text[first]], count, triggers[lowest[first]], content


def _copies_in_batch(order: np.ndarray, start: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether the same content stands earlier in the batch; texts of equal ``order`` are one text."""
    place = np.lexsort((start, order))
    _, first, group = np.unique(content[place], return_index=True, return_inverse=True)
    original = np.empty(len(place), np.int64)
    original[place] = place[first][group]
    return (order != order[original]) | (start != start[original])


def phrases(docs: DataFrame) -> DataFrame:
    """``(trigger, content, doc_id, version, start, count, copied)`` for each phrase of ``docs``.

    Phrases that stand earlier in the same batch are ``copied``. They need no comparison, so those
    that follow each other become one row, whose trigger is a number of its own.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["trigger", "content", "doc_id", "version", "start", "count", "copied"]

    def rows(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
            if not len(texts) or offsets[-1] - offsets[0] < PASSAGE:
                continue
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
            found = list(text_phrases(data, offsets - offsets[0]))
            if not found:
                continue
            text, start, count, trigger, content = map(np.concatenate, zip(*found))
            versions = batch.column("version").to_numpy()
            ranks = pc.rank(batch.column("doc_id"), null_placement="at_start", tiebreaker="dense").to_numpy()
            order = np.unique(np.stack([ranks.astype(np.int64), versions]), axis=1, return_inverse=True)[1].ravel()
            copied = _copies_in_batch(order[text], start, content)
            follows = copied[1:] & copied[:-1] & (text[1:] == text[:-1]) & (start[1:] == (start + count)[:-1])
            first = np.flatnonzero(np.r_[True, ~follows])
            count = np.add.reduceat(count, first)
            text, start, trigger, content, copied = (x[first] for x in (text, start, trigger, content, copied))
            trigger = np.where(copied, mix(content + np.arange(len(content), dtype=np.uint64)), trigger)
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                 pa.array(versions[text]), pa.array(start), pa.array(count), pa.array(copied)], names=names)

    return docs.select("doc_id", "version", "text").mapInArrow(
        rows, f"trigger long, content long, doc_id {id_type}, version long, start long, count long, copied boolean")


def compared(found: DataFrame) -> DataFrame:
    """``(doc, start, count, trigger, rivals)`` for the phrases that are copies or may hold some.

    ``rivals`` is the number of different phrases with the same trigger, null for a copy.
    """
    same = Window.partitionBy("trigger", "content").orderBy("doc_id", "version", "start")
    copied = F.col("copied") | (F.col("place") > 1)
    return (found.repartition("trigger").withColumn("place", F.rank().over(same))
            .withColumn("rivals", F.count_if(F.col("place") == 1).over(Window.partitionBy("trigger")))
            .where(copied | (F.col("rivals") > 1))
            .select(F.struct("doc_id", "version").alias("doc"), "start", "count", "trigger",
                    F.when(~copied, F.col("rivals")).alias("rivals")))


def _earlier_suffixes(table: pa.Table) -> pa.Table:
    """The passages of the phrases of ``table`` that stand earlier in one of them, as runs."""
    doc = table["doc"].combine_chunks()
    places = np.stack([pc.rank(doc.field("doc_id"), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64),
                       doc.field("version").to_numpy(), table["start"].to_numpy()])
    # Repeated rows bring the same phrase of the same document, which is no copy of itself.
    _, rows = np.unique(places, axis=1, return_index=True)
    start, count = places[2][rows], table["count"].to_numpy()[rows]
    data = np.frombuffer(b"".join(table["phrase"].take(pa.array(rows)).to_pylist()), np.uint8)
    phrase = np.repeat(np.arange(len(rows)), count)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    at = np.arange(len(phrase)) + phrase * (PASSAGE - 1)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, PASSAGE)[at].view(f"S{PASSAGE}").ravel()
    order = np.argsort(suffixes, kind="stable")
    earlier = np.zeros(len(at), bool)
    earlier[order[1:]] = suffixes[order[1:]] == suffixes[order[:-1]]
    phrase, offset = phrase[earlier], offset[earlier]
    first = np.flatnonzero((np.diff(phrase, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
    rows = pa.array(rows[phrase[first]])
    return pa.table({"doc_id": doc.field("doc_id").take(rows), "version": doc.field("version").take(rows),
                     "start": start[phrase[first]] + offset[first], "count": np.diff(first, append=len(phrase))})


def _crowded_suffixes(phrases: DataFrame) -> DataFrame:
    """The same for triggers with too many phrases for one array: Spark sorts their passages."""
    suffixes = phrases.select("doc", "start", "phrase", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("offset")).select(
        "doc", (F.col("start") + F.col("offset")).alias("start"),
        F.substring("phrase", F.col("offset").cast("int") + 1, F.lit(PASSAGE)).alias("suffix"))
    corpus_order = Window.partitionBy("suffix").orderBy("doc", "start")
    return (suffixes.withColumn("place", F.rank().over(corpus_order)).where("place > 1")
            .select("doc", "start", F.lit(1).cast("long").alias("count")))


def earlier_passages(docs: DataFrame) -> DataFrame:
    """``(doc, start, count)``: runs of passages of ``docs`` (doc, text as binary) that occur earlier."""
    found = stored(compared(phrases(docs.select("doc.*", "text"))), "phrases")
    doubtful = found.where("rivals is not null")
    arrays = doubtful.count() // PHRASES + 1
    places = doubtful.groupBy("doc").agg(F.collect_set(F.struct("start", "count", "trigger", "rivals")).alias("places"))
    texts = (docs.join(places, "doc").select("doc", "text", F.explode("places").alias("place")).select(
        "doc", "place.*", F.substring("text", F.col("place.start").cast("int") + 1,
                                      F.col("place.count").cast("int") + PASSAGE - 1).alias("phrase")))
    edges = (texts.where(F.col("rivals") <= PHRASES)
             .select("doc", "start", "count", "phrase", F.pmod("trigger", F.lit(arrays)).alias("array"))
             .groupBy("array").applyInArrow(_earlier_suffixes, found.select("doc.*", "start", "count").schema)
             .select(F.struct("doc_id", "version").alias("doc"), "start", "count"))
    runs = found.where("rivals is null").select("doc", "start", "count").unionByName(edges)
    if doubtful.where(F.col("rivals") > PHRASES).isEmpty():
        return runs
    return runs.unionByName(_crowded_suffixes(texts.where(F.col("rivals") > PHRASES)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            text, joined, rest, done = text.as_buffer(), [], [], 0
            for run in sorted(runs or [], key=lambda run: run["start"]):
                begin, end = run["start"], run["start"] + run["count"] + PASSAGE - 1
                if joined and begin <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"start": begin, "end": end})
            for span in joined:
                rest.append(memoryview(text)[done:span["start"]])
                done = span["end"]
            spans.append(joined)
            kept.append(b"".join([*rest, memoryview(text)[done:]]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x.as_buffer().size for x in batch.column("text")], pa.int64()),
             pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for each row of ``docs`` (doc_id, text).

    A text counts as UTF-8 bytes. Every byte that lies in a passage of 100 bytes which also starts
    earlier, in a document with a smaller ``doc_id`` or before in the same text, is removed. ``removed`` lists
    the longest such runs (start, end), and ``kept`` is the rest as binary. Passages never span documents.
    A null text is empty, a null ``doc_id`` comes first. Different texts with one ``doc_id`` follow each other in a
    fixed order; repeated rows count once and get equal results. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.struct("doc_id", F.xxhash64(text).alias("version")).alias("doc"), text.cast("binary").alias("text"))
    runs = earlier_passages(docs).groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return docs.join(runs, "doc", "left").select("doc.doc_id", "text", "runs").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without passages that occur earlier: sizes and the digest of what is kept."""
    kept = without_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
