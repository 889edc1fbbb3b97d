"""Word clustering that maximizes the likelihood of a corpus under a class bigram model.

Implements the exchange algorithm of Kneser and Ney (Eurospeech 1993), distributed as in Uszkoreit and Brants
(ACL 2008). Words are partitioned into shards. A task iterates over a shard, moves each word to its best class, and
updates a local copy of the class bigram counts. All moves are then applied and the counts are recomputed. Only one
subset (*part*) of the shards is updated per iteration, which limits how stale the local counts can get.

The clustered items are *units*, numbered from 0 with the most frequent first. Unit 0 is the text boundary and is the
only member of class 0. Bigrams are shuffled once, as the packed *contexts* of each unit. After that only *profiles*
are shuffled, which aggregate a unit's out-of-shard neighbours by class. The contexts of a very frequent unit can
therefore be split into many pieces that never need to be collected in one task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, shiftright

from muster.llm.tables import stored
from muster.llm.tallies import (
    PACKED_SCHEMA,
    Tally,
    merge_tallies,
    find_run_starts,
    unpack_tallies,
)
from muster.operators.joins import lookup_join

PARTS = 3
MAX_UNITS = 1 << 30

# A key bit-packs a unit, one of these three entry kinds, and a value (a neighbour or a class).
_BEFORE, _AFTER, _OWN_CLASS = range(3)
_UNIT_SHIFT, _KIND_SHIFT = 33, 31
_VALUE_MASK = (1 << _KIND_SHIFT) - 1
_PIECES_PER_SHARD = 8
# Prime, so that units share a shard if and only if they are equal modulo the number of shards.
_HASH_MULTIPLIER = 2_654_435_761
_SHARDS_PER_TASK = 4
_SHARE_AT_ONCE, _UNITS_AT_ONCE = 1e-3, 256
_EPSILON = 1e-12


@dataclass(frozen=True)
class Shards:
    """Partitioning of units into ``count`` shards, with the number of context ``pieces`` for the most frequent ones."""

    count: int
    pieces: np.ndarray

    @classmethod
    def sized(
        cls, total_tokens: int, top_unit_counts: np.ndarray, shard_tokens: int
    ) -> "Shards":
        """Create shards of about ``shard_tokens`` tokens from the total count and the counts of the first units."""
        pieces = 1 + np.trim_zeros(
            top_unit_counts * _PIECES_PER_SHARD // shard_tokens, "b"
        )
        return cls(
            PARTS * max(1, math.ceil(total_tokens / shard_tokens / PARTS)),
            np.append(pieces, 1),
        )

    def of(self, units: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        """Return the shard of each unit, or of its context piece ``salt``. It is always in part ``unit % PARTS``."""
        return (units // PARTS * _HASH_MULTIPLIER + salt) % (
            self.count // PARTS
        ) * PARTS + units % PARTS

    def contexts(
        self, first: np.ndarray, second: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Pack unit bigrams into the input rows for :func:`cluster`."""
        for side, units, neighbours in [
            (_BEFORE, second, first),
            (_AFTER, first, second),
        ]:
            tally = Tally(*np.unique(_key(units, side, neighbours), return_counts=True))
            units = tally.keys >> _UNIT_SHIFT
            neighbours = tally.keys & _VALUE_MASK
            yield tally.packed(
                2 * self.of(units, neighbours % self.pieces.take(units, mode="clip"))
                + side
            )


@dataclass(frozen=True)
class Classes:
    """Class assignments: ``held`` in every task's memory for the first units, and in ``rest`` for any others."""

    held: np.ndarray
    rest: DataFrame | None

    def after(self, moves: DataFrame) -> "Classes":
        """Return the assignments with each ``unit`` in ``moves`` updated to its new ``class``."""
        rest = self.rest
        if rest is not None:
            moves = stored(moves, "moves")
            joined = rest.join(moves.toDF("unit", "new"), "unit", "left")
            rest = stored(
                joined.select("unit", coalesce("new", "class").alias("class")),
                "classes",
            )
        units, classes = moves.where(col("unit") < len(self.held)).toArrow().columns
        class_lookup = self.held.copy()
        class_lookup[units.to_numpy()] = classes.to_numpy()
        return Classes(class_lookup, rest)


def cluster(
    bigrams: DataFrame,
    shards: Shards,
    initial_classes: Classes,
    n_classes: int,
    n_passes: int,
) -> tuple[Classes, np.ndarray]:
    """Run ``n_passes`` exchange passes over all units and return the assignments and class bigram count matrix.

    ``bigrams`` contains the :meth:`Shards.contexts` of the whole corpus. The result does not depend on how many
    assignments are held in memory.
    """

    def compute_shard_moves(profiles: pa.Table) -> pa.Table:
        return pa.table(
            list(
                compute_class_moves(
                    merge_tallies(profiles), bigram_counts.astype(np.float64)
                )
            ),
            ["unit", "class"],
        )

    contexts = _BigramContexts(bigrams, shards, initial_classes, n_classes)
    classes = initial_classes
    bigram_counts, n_partitions = contexts.class_bigrams(classes), math.ceil(
        shards.count / PARTS / _SHARDS_PER_TASK
    )
    for iteration in range(n_passes * PARTS):
        by_shard = (
            contexts.profiles(classes, iteration % PARTS)
            .repartition(n_partitions, "group")
            .groupBy("group")
        )
        classes = classes.after(
            by_shard.applyInArrow(compute_shard_moves, "unit long, class long")
        )
        bigram_counts = contexts.class_bigrams(classes)
    return classes, bigram_counts


class ContextProfiles(NamedTuple):
    """Per-unit neighbour counts by class (``before``, ``after``), with self-bigrams counted only in ``doubled``."""

    before: np.ndarray
    after: np.ndarray
    doubled: np.ndarray

    def gains(self, bigram_counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood, up to a constant, of moving each unit on its own to each class.

        ``bigram_counts`` must include every unit under its current class.
        """
        before, after, self_counts = self
        current = (np.arange(len(classes)), classes)
        tokens = after.sum(axis=1) + self_counts
        # Removing a unit changes only the row and column of its class.
        row = bigram_counts[classes] - after
        column = bigram_counts.T[classes] - before
        diagonal, sizes = (
            np.tile(vector, (len(classes), 1))
            for vector in (bigram_counts.diagonal(), bigram_counts.sum(axis=1))
        )
        diagonal[current] = column[current] = row[current] = (
            row[current] - before[current] - self_counts
        )
        sizes[current] -= tokens

        gains = _xlogx_delta(
            diagonal + after, before + self_counts[:, None]
        ) - _xlogx_delta(diagonal, before)
        for matrix, counts, class_vector, cross_vector in [
            (bigram_counts.T, after, row, column),
            (bigram_counts, before, column, row),
        ]:
            other_class_gains = _sum_xlogx_deltas(
                matrix,
                np.where(classes[:, None] == np.arange(len(bigram_counts)), 0, counts),
            )
            side_gains = other_class_gains + _xlogx_delta(
                cross_vector, counts[current][:, None]
            )
            side_gains[current] = _xlogx_delta(class_vector, counts).sum(axis=1)
            gains += side_gains
        return gains - 2 * _xlogx_delta(sizes, tokens[:, None])

    def best_classes(
        self, bigram_counts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return each unit's highest-gain class, excluding the boundary class. Ties keep the current class."""
        gains = self.gains(bigram_counts, classes)
        improvement = gains[:, 1:].max(axis=1) - gains[np.arange(len(classes)), classes]
        return np.where(
            (classes > 0) & (improvement > _EPSILON * bigram_counts.sum()),
            gains[:, 1:].argmax(axis=1) + 1,
            classes,
        )


def compute_class_moves(
    profiles: Tally, bigram_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the units in one shard that change class, and their new classes.

    The most frequent units are evaluated first. Units with too few tokens in total to affect each other are batched.
    """
    n_classes, (keys, counts) = len(bigram_counts), profiles
    is_own_class = keys >> _KIND_SHIFT & 3 == _OWN_CLASS
    units = keys[is_own_class] >> _UNIT_SHIFT
    initial_classes = keys[is_own_class] & _VALUE_MASK
    keys, counts = keys[~is_own_class], counts[~is_own_class]
    unit_indices = np.searchsorted(units, keys >> _UNIT_SHIFT)
    sides = keys >> _KIND_SHIFT & 3
    neighbours = keys & _VALUE_MASK
    # Neighbours in this shard are referenced by unit, as their class may change. All others are referenced by class.
    class_lookup = np.append(initial_classes, np.arange(n_classes))
    in_shard = neighbours >= n_classes
    neighbours[in_shard] = np.searchsorted(units, neighbours[in_shard] - n_classes)
    neighbours[~in_shard] += len(units)

    def reassign_batch(start: int, stop: int) -> None:
        entries = slice(*np.searchsorted(unit_indices, [start, stop]))
        unit_idx, side, neighbour_idx, count = (
            column[entries] for column in (unit_indices, sides, neighbours, counts)
        )

        def count_batch_bigrams() -> np.ndarray:
            first, second = np.where(
                side == _AFTER, [unit_idx, neighbour_idx], [neighbour_idx, unit_idx]
            )
            weights = count / (1 + ((start <= neighbour_idx) & (neighbour_idx < stop)))
            return np.bincount(
                class_lookup[first] * n_classes + class_lookup[second],
                weights,
                bigram_counts.size,
            ).reshape(bigram_counts.shape)

        shape = (2, stop - start, n_classes)
        cells = np.ravel_multi_index(
            [side, unit_idx - start, class_lookup[neighbour_idx]], shape
        )
        by_class = np.bincount(
            cells, count * (neighbour_idx != unit_idx), math.prod(shape)
        ).reshape(shape)
        batch_profiles = ContextProfiles(
            *by_class,
            np.bincount(unit_idx - start, count * (neighbour_idx == unit_idx)) / 2,
        )
        old_batch_counts = count_batch_bigrams()
        class_lookup[start:stop] = batch_profiles.best_classes(
            bigram_counts, class_lookup[start:stop]
        )
        bigram_counts[:] += count_batch_bigrams() - old_batch_counts

    cumulative_tokens = np.cumsum(np.bincount(unit_indices, counts)) / 2
    batch_ids = (
        cumulative_tokens // (_SHARE_AT_ONCE * bigram_counts.sum())
        + np.arange(len(units)) // _UNITS_AT_ONCE
    )
    for start, stop in pairwise([*find_run_starts(batch_ids), len(units)]):
        reassign_batch(start, stop)
    moved = class_lookup[: len(units)] != initial_classes
    return units[moved], class_lookup[: len(units)][moved]


class _Neighbours(NamedTuple):
    """Sorted ``units`` paired with their neighbours (``others``) on one ``side``, with counts and both classes."""

    side: int
    units: np.ndarray
    others: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    other_classes: np.ndarray


class _BigramContexts:
    """Materialized bigrams. Those with a unit whose class is not in memory are also stored unpacked, for joining."""

    def __init__(
        self, bigrams: DataFrame, shards: Shards, classes: Classes, n_classes: int
    ):
        self._shards = shards
        self._n_classes = n_classes
        n_in_memory = len(classes.held)

        def merge_group(rows: pa.Table) -> pa.Table:
            tally = merge_tallies(rows)
            return pa.table(
                tally.packed(np.full(len(tally.keys), rows["group"][0].as_py()))
            )

        def unpack_for_join(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group, (keys, counts) in unpack_tallies(batches):
                units = keys >> _UNIT_SHIFT
                neighbours = keys & _VALUE_MASK
                columns = {
                    "group": np.full(len(keys), group),
                    "unit": units,
                    "other": neighbours,
                    "count": counts,
                }
                yield pa.record_batch(columns).filter(
                    np.maximum(units, neighbours) >= n_in_memory
                )

        by_group = bigrams.repartition(shards.count, "group").groupBy("group")
        self._packed = stored(
            by_group.applyInArrow(merge_group, PACKED_SCHEMA), "contexts"
        )
        if classes.rest is not None:
            rows = self._packed.mapInArrow(
                unpack_for_join, "group long, unit long, other long, count long"
            )
            self._single = stored(rows, "unheld-contexts")

    def class_bigrams(self, classes: Classes) -> np.ndarray:
        n_classes = self._n_classes

        def count_bigrams(
            neighbour_batches: Iterator[_Neighbours],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(n_classes**2)
            for batch in neighbour_batches:
                cells += np.bincount(
                    batch.classes * n_classes + batch.other_classes,
                    batch.counts,
                    len(cells),
                )
            yield pa.record_batch(
                [np.flatnonzero(cells), cells[cells > 0].astype(np.int64)],
                ["cell", "count"],
            )

        partial_counts = self._over(
            col("group") % 2 == _AFTER, classes, count_bigrams, "cell long, count long"
        )
        cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
        bigram_counts = np.zeros((n_classes, n_classes), np.int64)
        bigram_counts.flat[cells.to_numpy()] = counts.to_numpy()
        return bigram_counts

    def profiles(self, classes: Classes, part: int) -> DataFrame:
        """Return packed partial profiles for the units in ``part``, with each unit's shard as the ``group``."""
        shards, n_classes = self._shards, self._n_classes

        def build_profiles(
            neighbour_batches: Iterator[_Neighbours],
        ) -> Iterator[pa.RecordBatch]:
            for batch in neighbour_batches:
                tally = _build_partial_profiles(batch, shards, n_classes)
                yield tally.packed(shards.of(tally.keys >> _UNIT_SHIFT))

        return self._over(
            shiftright("group", 1) % PARTS == part,
            classes,
            build_profiles,
            PACKED_SCHEMA,
        )

    def _over(
        self, predicate: Column, classes: Classes, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each partition of the contexts matching ``predicate``, with their classes attached."""
        class_lookup = classes.held
        needs_join = classes.rest is not None

        def read_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[_Neighbours]:
            for group, (keys, counts) in unpack_tallies(batches):
                units = keys >> _UNIT_SHIFT
                neighbours = keys & _VALUE_MASK
                if needs_join:
                    in_memory = np.maximum(units, neighbours) < len(class_lookup)
                    units = units[in_memory]
                    neighbours = neighbours[in_memory]
                    counts = counts[in_memory]
                yield _Neighbours(
                    group % 2,
                    units,
                    neighbours,
                    counts,
                    class_lookup[units],
                    class_lookup[neighbours],
                )

        def read_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[_Neighbours]:
            for batch in batches:
                sides, *columns = (
                    column.fill_null(-1).to_numpy()
                    for column in batch.sort_by("unit").columns
                )
                for side in (_BEFORE, _AFTER):
                    units, neighbours, counts, *joined_classes = (
                        column[sides == side] for column in columns
                    )
                    resolved_classes = np.where(
                        np.less(joined_classes, 0),
                        class_lookup.take(np.stack([units, neighbours]), mode="clip"),
                        joined_classes,
                    )
                    yield _Neighbours(
                        side, units, neighbours, counts, *resolved_classes
                    )

        results = self._packed.where(predicate).mapInArrow(
            lambda batches: func(read_packed(batches)), schema
        )
        if not needs_join:
            return results
        joined = lookup_join(self._single.where(predicate), classes.rest, ["unit"])
        joined = lookup_join(
            joined, classes.rest.toDF("other", "other_class"), ["other"]
        )
        joined = joined.selectExpr(
            "group % 2", "unit", "other", "count", "class", "other_class"
        )
        return results.union(
            joined.mapInArrow(lambda batches: func(read_joined(batches)), schema)
        )


def _build_partial_profiles(
    batch: _Neighbours, shards: Shards, n_classes: int
) -> Tally:
    starts = find_run_starts(batch.units)
    units = batch.units[starts]
    run_lengths = np.diff(starts, append=len(batch.units))
    in_shard = (batch.units - batch.others) % shards.count == 0
    cells = (
        np.repeat(np.arange(len(units)) * n_classes, run_lengths) + batch.other_classes
    )
    by_class = np.bincount(cells, batch.counts * ~in_shard).astype(np.int64)
    (nonzero_cells,) = by_class.nonzero()
    entries = [
        (
            _key(
                units[nonzero_cells // n_classes], batch.side, nonzero_cells % n_classes
            ),
            by_class[nonzero_cells],
        ),
        (
            _key(batch.units[in_shard], batch.side, n_classes + batch.others[in_shard]),
            batch.counts[in_shard],
        ),
        (_key(units, _OWN_CLASS, batch.classes[starts]), np.ones_like(units)),
    ]
    return Tally(*map(np.concatenate, zip(*entries, strict=True))).summed()


def _key(units: np.ndarray, kind: int, values: np.ndarray) -> np.ndarray:
    return units << _UNIT_SHIFT | kind << _KIND_SHIFT | values


def _sum_xlogx_deltas(matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the increase in ``x log x`` from adding each row of ``counts`` to each column of ``matrix``.

    Few counts are distinct, so they are deduplicated first.
    """
    distinct, inverse = np.unique(
        counts.astype(np.int64) * len(matrix) + np.arange(len(matrix)),
        return_inverse=True,
    )
    increments, rows = np.divmod(distinct, len(matrix))
    return _xlogx_delta(matrix[rows], increments[:, None])[
        inverse.reshape(counts.shape)
    ].sum(axis=1)


def _xlogx_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the increase in ``x log x`` when ``increments`` is added to ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )
