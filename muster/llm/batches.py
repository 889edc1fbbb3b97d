"""Helpers for the Arrow batches that a task receives."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``, which index ``distinct``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``max_bytes``, which bounds a task's working memory whatever its batches hold."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the :func:`slices` of their column ``text``."""
    for batch in batches:
        for part in iter_text_slices(batch["text"], max_bytes):
            yield batch[part]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    coded = flat.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        coded.dictionary,
        coded.indices.to_numpy(),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )
