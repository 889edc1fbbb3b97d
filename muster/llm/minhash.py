"""Compute shingle sets and MinHash signatures for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from muster.llm.batches import lengths_to_offsets, split_words
from muster.llm.words import SHINGLE_WORDS

# Number of shingles permuted at a time, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def compute_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> pa.ListArray:
    """Return the sorted 64-bit hashes of each non-null text's distinct ``width``-word shingles, ASCII-lowercased.

    A text shorter than ``width`` words yields a single shingle, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(word_hashes[words.ids], np.repeat(words.offsets[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes += padded[offset : offset + len(window_hashes)]
        splitmix64(window_hashes)

    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    shingle_sets = [
        _deduplicate_sorted(window_hashes[start:stop].view(np.int64))
        for start, stop in zip(starts, stops, strict=True)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets),
    )


def compute_signatures(shingle_sets: pa.ListArray, num_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` 64-bit values per set.

    Two signatures match at a given position with probability equal to the Jaccard similarity of their sets.
    """
    multipliers = (
        splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    shingles = shingle_sets.values.to_numpy().astype(np.uint32) | 1
    set_ids = pc.list_parent_indices(shingle_sets).to_numpy()
    min_hashes = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for start in range(0, len(shingles), _CHUNK_SIZE):
        chunk, chunk_set_ids = (
            shingles[start : start + _CHUNK_SIZE],
            set_ids[start : start + _CHUNK_SIZE],
        )
        offsets = np.flatnonzero(np.diff(chunk_set_ids, prepend=-1))
        permuted = np.empty_like(chunk)
        minima = [
            np.minimum.reduceat(np.multiply(chunk, multiplier, out=permuted), offsets)
            for multiplier in multipliers
        ]
        min_hashes[chunk_set_ids[offsets]] = np.minimum(
            min_hashes[chunk_set_ids[offsets]], np.stack(minima, axis=1)
        )
    return splitmix64(min_hashes.astype(np.uint64))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. It is a bijection in which each output bit depends on all input bits."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values
