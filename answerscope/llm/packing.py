"""Pack documents of all lengths into training sequences of several context sizes.

Each document ends with an end token. Its full windows of the largest size become sequences as they
are. The rest is routed to the smallest size that holds it, and the gap is filled with whole
documents of shorter sizes, or with a piece cut from one where none fits. So sequences are full,
most short documents stay whole, and only the last sequence of a task may need padding.

A task packs the documents it reads as they come, so nothing is shuffled and a lost task is
simply run again.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table
from answerscope.llm.tokens import load_encoding, token_ids

# Context sizes, powers of two. A sequence of another length is padded to the largest.
CONTEXT_SIZES = (128, 256, 512, 1024)
END_TOKEN = 0
# Tokens of all sequences in a step group, which have one length.
STEP_TOKENS = 32_768
# Documents among which gap fillers are looked for.
POOL_DOCUMENTS = 4096


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` and on of one document."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (replace(self, ids=self.ids[:length]),
                replace(self, start=self.start + length, ids=self.ids[length:]))


class Packer:
    """Turns a stream of documents into full sequences, holding back at most one pool."""

    def __init__(self, sizes: Sequence[int] = CONTEXT_SIZES, pool: int = POOL_DOCUMENTS):
        self.sizes, self.pool = sorted(sizes), pool
        self.waiting: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        largest = self.sizes[-1]
        while len(piece.ids) >= largest:
            full, piece = piece.cut(largest)
            yield [full]
        if len(piece.ids):
            self.waiting.append(piece)
        if len(self.waiting) >= self.pool:
            yield from self.pack()

    def pack(self) -> Iterator[list[Piece]]:
        """Pack the pool into full sequences; what does not fill one waits for the next pool."""
        pool = sorted(self.waiting, key=lambda piece: len(piece.ids))
        lengths = [len(piece.ids) for piece in pool]
        self.waiting = []
        while pool:
            sequence, length = [pool.pop()], lengths.pop()
            room = next(size for size in self.sizes if size >= length) - length
            while room and pool:
                at = bisect_right(lengths, room) - 1
                piece, length = pool.pop(max(at, 0)), lengths.pop(max(at, 0))
                if length > room:
                    piece, rest = piece.cut(room)
                    at = bisect_right(lengths, len(rest.ids))
                    pool.insert(at, rest)
                    lengths.insert(at, len(rest.ids))
                sequence.append(piece)
                room -= len(piece.ids)
            if room:
                self.waiting = sequence
            else:
                yield sequence

    def finish(self) -> Iterator[list[Piece]]:
        """Pack what waits; the last sequence may be short."""
        yield from self.pack()
        if self.waiting:
            yield self.waiting


def pack_documents(docs: DataFrame, tokenizer: str, sizes: Sequence[int] = CONTEXT_SIZES) -> DataFrame:
    """The pieces of all sequences that the rows of ``docs`` (doc_id, text) are packed into.

    Returns ``(doc_id, start, ids, doc_tokens, sequence_id, offset, sequence_tokens, step_group)``:
    ``ids`` holds the piece's tokens as little-endian 32-bit numbers, ``start`` the document's tokens
    before it, ``offset`` those of the sequence before it. ``sequence_tokens`` is the sequence's length
    with padding. Sequences of one ``step_group`` have one length and make up about ``STEP_TOKENS``.
    ``tokenizer`` is the path of a vocabulary file that every executor can read. A null text
    counts as empty: its document is the end token alone. Repeated rows are packed as often as
    they occur; other columns are ignored.
    """
    largest = max(sizes)

    def rows(batches):
        encoding, packer = load_encoding(tokenizer), Packer(sizes)
        first, number, steps = TaskContext.get().partitionId() << 40, 0, Counter()

        def table(sequences) -> Iterator[pa.RecordBatch]:
            nonlocal number
            columns: list[list] = [[] for _ in range(8)]
            for sequence in sequences:
                length = sum(len(piece.ids) for piece in sequence)
                padded = length if length & (length - 1) == 0 else largest
                step = first + (padded.bit_length() << 34) + steps[padded] // max(1, STEP_TOKENS // padded)
                steps[padded] += 1
                offset = 0
                for piece in sequence:
                    values = (piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, first + number, offset,
                              padded, step)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(piece.ids)
                number += 1
            if columns[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], id_type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()),
                     *[pa.array(column, pa.int64()) for column in columns[3:]]],
                    names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens",
                           "step_group"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                yield from table(sequence for doc_id, text in zip(
                    part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                    for ids in [np.append(token_ids(encoding, text or ""), np.uint32(END_TOKEN)).astype("<u4")]
                    for sequence in packer.add(Piece(doc_id, 0, ids, len(ids))))
        yield from table(packer.finish())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "sequence_tokens long, step_group long")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``pack_documents`` with each piece's length and checksum in place of its tokens."""
    pieces = pack_documents(docs, tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens",
                         "step_group")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of at most 1,024 tokens."""
    return packed_pieces(read_table(spark, root, "documents"))
