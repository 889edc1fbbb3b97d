"""Byte-level BPE encoding and decoding with an index of pair occurrences.

A typical encoder processes one word at a time and rescans it after every merge. Here each task concatenates the
distinct words of many texts and maps each mergeable pair to all its positions. Merges are applied in ascending rank
order, each to all its positions at once, and only the pairs adjacent to a merge are reindexed.
"""

import heapq
import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import pre_tokenizers

from muster.llm.batches import lengths_to_offsets, iter_text_slices
from muster.llm.words import whole_text

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization splits a text into words. Merges never cross word boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Libraries disagree on whether the newest Unicode characters are letters, so texts with any fall back to `tokenizers`.
_UNASSIGNED_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"
_NO_TOKEN = -1
_INDEX_CHUNK_SIZE = 1 << 17


class Vocabulary:
    """The tokens and merges of a ``tokenizers`` JSON file. Anything other than plain byte-level BPE is rejected."""

    def __init__(self, description: dict):
        _require_byte_level(description)
        token_to_id = description["model"]["vocab"]
        symbol_to_byte = _build_byte_alphabet()
        self.added = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }
        self.byte_tokens = np.array(
            [
                token_to_id[symbol]
                for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)
            ],
            np.int32,
        )

        id_to_bytes = {
            id_: bytes(map(symbol_to_byte.get, token))
            for token, id_ in token_to_id.items()
            if token not in self.added
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self.added.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        ]
        self.merges = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        ).reshape(-1, 3)
        keys = np.append(
            _encode_pair_keys(self.merges[:, 0], self.merges[:, 1]),
            np.iinfo(np.int64).max,
        )
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]

        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_token = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair is not mergeable."""
        keys = _encode_pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids, using a single pair index for all their words."""
        unassigned_flags = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        words_per_text = [
            pa.array(self._words(text.as_py(), flag), pa.string())
            for text, flag in zip(texts, unassigned_flags, strict=True)
        ]
        words = (
            pa.chunked_array(words_per_text, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        encoded = _PairIndex(self, words.dictionary).merge_all()

        added_indices = (
            pc.index_in(words.dictionary, pa.array(self.added, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        entry_indices = np.where(
            added_indices < 0, np.arange(len(encoded)), len(encoded) + added_indices
        )
        entries = pa.concat_arrays(
            [encoded, pa.array([[id_] for id_ in self.added.values()], encoded.type)]
        )
        ids_per_word = entries.take(entry_indices[words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(
                lengths_to_offsets([len(text_words) for text_words in words_per_text])
            ),
            ids_per_word.values,
        )

    def decode(self, id_lists: pa.ListArray) -> Iterator[str]:
        """Decode each non-null id list to text. Unknown ids are skipped, and malformed UTF-8 becomes U+FFFD."""
        unknown_id = len(self.spellings) - 1
        for id_list in id_lists:
            ids = id_list.values.drop_null().to_numpy()
            token_bytes = self.spellings.take(
                np.minimum(ids.view(np.uint32), unknown_id)
            )
            yield _concat_bytes(token_bytes).tobytes().decode(errors="replace")

    def _words(self, text: str, has_unassigned_char: bool) -> list[str]:
        """Pre-tokenize the text into words. An added token is always a separate word, wherever it occurs."""
        pretokenize = (
            _pretokenize_with_library
            if has_unassigned_char
            else _pretokenize_with_regex
        )
        if not any(token in text for token in self.added):
            return pretokenize(text)
        parts = self._added_token.split(text)
        return [
            word
            for i, part in enumerate(parts)
            for word in ([part] if i % 2 else pretokenize(part))
        ]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a file on the driver, by default :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return Vocabulary(json.loads(file.read_text(encoding="utf-8")))


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids, empty for null or empty text. Special tokens are recognized, not added.

    Each text is encoded in full and independently, without a shuffle, so duplicate rows, empty tables and other columns
    make no difference. Only the vocabulary is sent to the executors.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            vocabulary.encode(batch[text_slice])
            for batch in batches
            for text_slice in iter_text_slices(batch)
        )

    return encode_udf(whole_text(text))


def encode_verified(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``token_ids``, as in :func:`encode`, and ``lossless``: whether they decode to the input."""

    @arrow_udf("token_ids array<int>, lossless boolean")
    def encode_verified_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch)
        ):
            ids = vocabulary.encode(texts)
            lossless = pc.equal(
                pa.array(vocabulary.decode(ids), texts.type, size=len(ids)), texts
            )
            yield pa.StructArray.from_arrays([ids, lossless], ["token_ids", "lossless"])

    return encode_verified_udf(whole_text(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string."""

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return pa.array(vocabulary.decode(id_lists), pa.string(), size=len(id_lists))

    return decode_udf(coalesce(ids, array()).cast("array<int>"))


class _PairIndex:
    """A linked list of tokens with a sentinel around each word, and an index from merge rank to pair positions.

    Entries invalidated by a merge are deleted lazily: they are filtered out when their rank is processed.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        self.tokens = np.insert(
            vocabulary.byte_tokens[_concat_bytes(words)], offsets, _NO_TOKEN
        )
        self.gaps = offsets + np.arange(len(offsets))
        self.after = np.arange(1, len(self.tokens) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.rank_type = np.min_scalar_type(len(vocabulary.merges))
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(self.tokens) - 1, _INDEX_CHUNK_SIZE):
            self._index(self.before[start + 1 : start + 1 + _INDEX_CHUNK_SIZE])

    def merge_all(self) -> pa.ListArray:
        """Apply merges until no mergeable pair remains, and return the tokens of each word."""
        while self.active_ranks:
            self._merge(heapq.heappop(self.active_ranks))
        is_token = self.tokens != _NO_TOKEN
        return pa.ListArray.from_arrays(
            np.cumsum(is_token, dtype=np.int32)[self.gaps], self.tokens[is_token]
        )

    def _merge(self, rank: int) -> None:
        left, right, merged = self.vocabulary.merges[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.after[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._every_other(np.unique(positions))
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions], self.tokens[right_positions] = merged, _NO_TOKEN
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._index(np.concatenate([self.before[positions], positions]))

    def _every_other(self, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs to merge: the first, third, fifth and so on in each run of a repeated token."""
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _index(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        if not len(mergeable):
            return
        # A stable sort of narrow integer types uses radix sort, and keeps each rank's positions in memory order.
        sort_order = mergeable[
            ranks[mergeable].astype(self.rank_type).argsort(kind="stable")
        ]
        positions = positions[sort_order]
        ranks = ranks[sort_order]
        for start, stop in pairwise(
            [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(positions)]
        ):
            rank = ranks.item(start)
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(positions[start:stop])


def _pretokenize_with_regex(text: str) -> list[str]:
    return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)


def _pretokenize_with_library(text: str) -> list[str]:
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return [text[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)]


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each token pair into an int64 key, which is negative if either side is ``_NO_TOKEN``."""
    return (left.astype(np.int64) << 32) | right


def _concat_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of non-null strings as a view of Arrow's contiguous data buffer."""
    if not len(strings):
        return np.empty(0, np.uint8)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]


def _build_byte_alphabet() -> dict[str, int]:
    """Map token symbols to bytes. Printable bytes represent themselves, and the rest use code points from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    added_tokens = description.get("added_tokens", [])
    unsupported = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        description.get("normalizer"),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
