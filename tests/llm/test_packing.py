"""Packed sequences put back together into the documents they came from."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from answerscope.llm.packing import default_tokenizer, document_sequences, pack_documents
from answerscope.llm.tokens import load_encoding, token_ids

TEXTS = [None, "", " ", "one", "The quick brown fox doesn't jump.\n\n  Twice  \t", "éöü ß 漢字 🎉 12345", "x" * 30_000,
         "word " * 5_000, "<|endoftext|>", "one<|endoftext|> two", "a" + " " * 1_100_000 + "b", "\n\t" * 600_000] + [
    f"text {i} " * (i % 90) for i in range(300)]


def reference():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "").ids, 0]


def test_ids_equal_the_tokenizers_library():
    ids, encoding = reference(), load_encoding(default_tokenizer())
    for text in TEXTS:
        assert [*token_ids(encoding, text or "").tolist(), 0] == ids(text)


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, start int")
    pieces = pack_documents(docs.repartition(3), default_tokenizer()).collect()
    ids, found, sequences = reference(), defaultdict(dict), defaultdict(dict)
    for p in pieces:
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"], p["sequence_tokens"], p["step_group"]][p["offset"]] = len(p["ids"]) // 4
    for i, text in enumerate(TEXTS):
        parts = [found[i][start] for start in sorted(found[i])]
        assert sum(parts, []) == ids(text)
        assert sorted(found[i]) == [sum(map(len, parts[:k])) for k in range(len(parts))]
    assert len(sequences) == len({key[0] for key in sequences})
    padding = 0
    for (_, padded, _), parts in sequences.items():
        assert sorted(parts) == [sum(parts[o] for o in sorted(parts)[:k]) for k in range(len(parts))]
        length = sum(parts.values())
        assert length <= padded <= 1024 and (padded == 1024 or padded == length)
        padding += padded - length
    assert padding <= 3 * 1023
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0


def test_step_groups_hold_one_length(spark, small):
    sequences = document_sequences(spark, small).select("sequence_id", "sequence_tokens", "step_group").distinct().toPandas()
    groups = sequences.groupby("step_group")["sequence_tokens"].agg(["nunique", "sum"])
    assert (groups["nunique"] == 1).all() and (groups["sum"] <= 32_768).all()


@pytest.mark.parametrize("missing", [os.path.join(os.sep, "no", "such", "file.json")])
def test_missing_vocabulary(missing):
    with pytest.raises(FileNotFoundError):
        load_encoding(missing)
