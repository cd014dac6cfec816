"""Piece ids equal those of the sentencepiece library, and decode to the same text."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from helpers import documents
from marquee.llm import jobs, sentence_pieces
from sentencepiece import SentencePieceProcessor


@pytest.fixture(scope="module")
def model():
    return jobs.read_vocabulary(name=jobs.PIECE_MODEL)


def odd_texts():
    """Made-up texts of runs of spaces, rare characters, special pieces and long words."""
    rng = random.Random(5)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "==", "<s>", "</s>", "<unk>", "<0x0A>", "▁", "é", "é", "中文", "🙂", "​", "0", "a", "st"]
    yield from ["", " ", " " * 100, "a" * 5000, "\x00", "=-" * 3000]
    for _ in range(3000):
        yield "".join(rng.choice(parts) for _ in range(rng.randrange(25)))


def test_ids_equal_those_of_the_library(model):
    encoder, library = sentence_pieces.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    for text in odd_texts():
        ids = memoryview(encoder.encode(text)).cast("i").tolist()
        assert ids == library.encode(text), text


def test_tokens_of_a_word_are_what_merging_gives(model):
    encoder, rng = sentence_pieces.PieceEncoder(model), random.Random(6)
    for _ in range(2000):
        word = "".join(rng.choice("▁etaoinshr") for _ in range(rng.randrange(1, 20)))
        assert encoder.tokens(word) == list(encoder.merges(word))[-1][1]


def test_lists_are_taken_from_a_part_of_an_array():
    lists = pa.array([[9], [1, 2], [], [3]], pa.list_(pa.int32()))
    assert list(sentence_pieces.id_lists(lists)) == [[9], [1, 2], [], [3]]
    assert list(sentence_pieces.id_lists(lists[1:])) == [[1, 2], [], [3]]
    assert list(sentence_pieces.id_lists(lists[:0])) == []


def test_documents(spark, tmp_path, model):
    texts = [None, "", "  two  spaces ", "tab\tand\nline", "same", "same", "word " * 30_000]
    documents(spark, texts).withColumnRenamed("lang", "ids").write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_proto=model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids) if ids else "")))
    assert sorted(map(tuple, jobs.encode_documents(spark, str(tmp_path)).collect())) == expected


def test_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.encode_documents(spark, str(tmp_path)).count() == 0
