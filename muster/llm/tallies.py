"""Compact storage for counts of integer keys, with many thousands of keys packed into each row.

A corpus has nearly as many distinct bigrams as tokens, so one row per bigram would take more space than the text.
Sorted keys are close together, so delta encoding and compression reduce each one to two or three bytes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "group long, size long, steps binary, counts binary"
KEYS_PER_ROW = 1 << 18

_ARROW_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "size": pa.int64(),
        "steps": pa.binary(),
        "counts": pa.binary(),
    }
)


class Tally(NamedTuple):
    """Non-negative ``keys`` with their ``counts``."""

    keys: np.ndarray
    counts: np.ndarray

    def summed(self) -> "Tally":
        """Sum the counts per key and return them in ascending key order."""
        order = np.argsort(self.keys, kind="stable")
        keys = self.keys[order]
        starts = find_run_starts(keys)
        return Tally(keys[starts], np.add.reduceat(self.counts[order], starts))

    def packed(self, groups: np.ndarray) -> pa.RecordBatch:
        """Encode as :data:`PACKED_SCHEMA` rows, each holding keys from one group. Keys must be in ascending order."""
        order = np.argsort(
            groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
        )
        rows = []
        for group_indices in np.split(order, find_run_starts(groups[order])[1:]):
            for start in range(0, len(group_indices), KEYS_PER_ROW):
                indices = group_indices[start : start + KEYS_PER_ROW]
                deltas = _compressed(np.diff(self.keys[indices], prepend=0))
                counts = _compressed(self.counts[indices])
                rows.append(
                    {
                        "group": groups[indices[0]],
                        "size": len(indices),
                        "steps": deltas,
                        "counts": counts,
                    }
                )
        return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def unpack_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Tally]]:
    """Decode each :data:`PACKED_SCHEMA` row into a ``(group, tally)`` pair."""
    for batch in batches:
        for row in zip(*batch.select(_ARROW_SCHEMA.names).columns, strict=True):
            group, size, deltas, counts = (value.as_py() for value in row)
            yield group, Tally(
                np.cumsum(_decode_int64_array(deltas, size)),
                _decode_int64_array(counts, size),
            )


def merge_tallies(table: pa.Table) -> Tally:
    """Merge :data:`PACKED_SCHEMA` rows into a single tally, summing the counts per key."""
    tallies = [tally for _, tally in unpack_tallies(table.to_batches())]
    return Tally(*map(np.concatenate, zip(*tallies, strict=True))).summed()


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _compressed(values: np.ndarray) -> bytes:
    """Encode ``values`` as the byte width of the largest value, followed by the zstd-compressed byte planes."""
    width = (int(values.max()).bit_length() + 7) // 8
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decode_int64_array(encoded: bytes, size: int) -> np.ndarray:
    width = encoded[0]
    values = np.zeros((size, 8), np.uint8)
    planes = np.frombuffer(
        pa.decompress(encoded[1:], width * size, "zstd"), np.uint8
    ).reshape(width, size)
    for position, plane in enumerate(planes):
        values[:, position] = plane
    return values.view("<i8")[:, 0]
