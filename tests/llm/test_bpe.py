"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from tokenizers import Tokenizer

from muster.llm.batches import iter_text_slices
from muster.llm.bpe import DEFAULT_FILE, decode, encode, load_vocabulary
from muster.llm.queries import token_round_trip
from muster.llm.tables import read_table
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
)

hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
pieces = strategies.sampled_from(
    ["a", "aa", " ", "\n", "'s", "'LL", "0", "=", "\x85", "\x1c", "<|endoftext|>", "<|"]
)
edge_case_texts = strategies.lists(
    pieces | strategies.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@hypothesis_settings
@for_all(strategies.lists(edge_case_texts, max_size=20))
def test_encode_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode(text).ids for text in texts]
    assert list(vocabulary.decode(encoded)) == texts


@hypothesis_settings
@for_all(
    strategies.lists(
        strategies.integers(0, 300) | strategies.integers(50_000, 50_300), max_size=20
    )
)
def test_decode_matches_reference(vocabulary, library, ids):
    (text,) = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert text == library.decode(ids, skip_special_tokens=False)


def test_encode_matches_reference_on_repeated_symbols_and_recent_unicode_letters(
    vocabulary, library
):
    texts = [
        symbol * length
        for symbol in ("a", "-", " ", "0", "ab")
        for length in (*range(1, 70), 10_001)
    ]
    texts.append(
        "".join(
            f"{chr(code_point)}'s "
            for code_point in [*range(0x550, 0x900), *range(0x10900, 0x11E00)]
        )
    )
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    encoded_df = add_passthrough_columns(
        documents(spark, EDGE_CASE_ROWS), "ids"
    ).withColumn("ids", encode("text", vocabulary))
    actual = collect_and_check_passthrough(
        encoded_df.withColumn("decoded", decode("ids", vocabulary))
    )
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS]
    assert [(row["ids"], row["decoded"]) for row in actual] == [
        (library.encode(text).ids, text) for text in texts
    ]


def test_round_trip_digests_match_reference(spark, data_root, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    data_dir = str(data_root / "sf0.001")
    texts = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert rows(token_round_trip(spark, data_dir)) == [
        (doc_id, *compute_digests(text or "")) for doc_id, text in texts
    ]


def test_slices_respect_size_limit_without_splitting_texts():
    texts = pa.array(["aa", "bb", "far too long", "", "c"])
    assert [
        texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts, 4)
    ] == [["aa", "bb"], ["far too long"], ["", "c"]]


def test_rejects_unsupported_vocabulary_type(tmp_path):
    (tmp_path / "pieces.json").write_text('{"model": {"type": "Unigram"}}')
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(tmp_path / "pieces.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        rows(
            documents(spark, []).select(
                decode(encode("text", vocabulary), vocabulary).alias("text")
            )
        )
        == []
    )
