"""Compute one period of an earliest-deadline-first Pfair schedule in parallel, using only built-in Spark functions.

Sources of equal weight have the same releases and deadlines, so they form a *tier* whose members are served round-robin:
turn ``k`` is block ``k // members`` of member ``k % members``. A period of ``n`` slots has under ``sqrt(2 * n)`` tiers.

The period is split into frames that are scheduled independently. Each frame needs the blocks pending at its start, which
can be derived without running the schedule. The *backlog* (blocks released minus slots elapsed) does not depend on which
sources were served. The number of pending blocks released before a given slot is bounded by the minimum backlog since
that slot. Within these bounds, the pending blocks are those with the latest deadlines.

The first pass computes the minimum backlog since each tier's last release, and the second simulates each frame. The
result is identical to a sequential simulation of the whole period and costs O(blocks * tiers).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from muster.functions.binding import let
from muster.llm.words import indices
from muster.operators.joins import union_by_name

FRAME_SLOTS = 1024

_BLOCKS_PER_BATCH = 1 << 16
_RUNS_SCHEMA = (
    "array<struct<weight: bigint, turn: bigint, slot: bigint, length: bigint>>"
)


class Tier(NamedTuple):
    """A group of ``members`` sources with the same ``weight``, each with at most ``blocks`` blocks per period."""

    weight: int
    members: int
    blocks: int


class Schedule:
    """A Pfair schedule over tiers. Ties go to the earlier tier, and a slot is idle if no released block is pending."""

    def __init__(
        self, spark: SparkSession, tiers: Sequence[Tier], frame_slots: int = FRAME_SLOTS
    ):
        self.period = lit(sum(tier.weight * tier.members for tier in tiers)).cast(
            "long"
        )
        self._spark = spark
        self._frame_slots = frame_slots
        self._tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Append a sentinel tier that never releases a block. Its minimum backlog is the overall minimum, which gives
        # the number of idle slots so far.
        format_tier = "named_struct('number', {}, 'weight', {}L, 'members', {}L, 'blocks', {}L)".format
        self._tiers = expr(
            f"array({', '.join(format_tier(n, *tier) for n, tier in enumerate([*tiers, Tier(1, 0, 0)]))})"
        )

    def release(self, block: Column, weight: Column) -> Column:
        """Return the earliest slot in which a block can be scheduled."""
        return _mul_div(block, self.period, weight)

    def deadline(self, block: Column, weight: Column) -> Column:
        """Return a block's deadline slot (exclusive)."""
        return _mul_div(block + 1, self.period, weight, up=True)

    def slots(self) -> DataFrame:
        """Return the ``slot`` assigned to each ``turn`` of each ``weight``."""
        frames = (
            self._lowest_backlogs()
            .where(col("start") < self.period)
            .repartition(self._tasks, "start")
        )
        tier = col("tier")
        last_block = col("released") - 1
        release = self.release(last_block, tier.weight).alias("release")
        latest = struct(
            self.deadline(last_block, tier.weight), "tier", release, "released", "low"
        )
        return (
            frames.groupBy("start")
            .agg(sort_array(collect_list(latest), asc=False).alias("latest"))
            .select(
                inline(
                    self._walk(
                        col("start"),
                        zip_with(
                            "latest.tier", _count_turns_taken("latest"), self._head
                        ),
                    )
                )
            )
            .withColumn("step", explode(indices(col("length"))))
            .selectExpr("weight", "turn + step AS turn", "slot + step AS slot")
        )

    def _lowest_backlogs(self) -> DataFrame:
        """Return, per frame start and tier, the blocks ``released`` and the minimum backlog since the last release."""
        frame, start = col("frame"), col("start")

        def backlog_at(slot: Column) -> Column:
            released_per_tier = transform(
                self._tiers, lambda tier: tier.members * self._released(tier, slot)
            )
            return _array_sum(released_per_tier) - slot

        def build_tier_state(tier: Column) -> Column:
            def min_change_after(last_release: Column) -> Column:
                return array_min(
                    F.filter("dips", lambda delta: delta.slot > last_release)["change"]
                )

            released = self._released(tier, start)
            frame_min = col("opening") + let(
                self.release(released - 1, tier.weight), min_change_after
            )
            return struct(
                tier.alias("tier"),
                released.alias("released"),
                least(frame_min, "closing").alias("low"),
            )

        release_window = Window.partitionBy("tier.number", "released").orderBy("start")
        return (
            self._dips()
            .withColumn(
                "start", explode(array(self._next_release(frame + self._frame_slots)))
            )
            .select(
                "*",
                inline(
                    array(
                        struct(
                            backlog_at(frame).alias("opening"),
                            backlog_at(start).alias("closing"),
                        )
                    )
                ),
            )
            .select("start", inline(transform(self._tiers, build_tier_state)))
            .withColumn("low", F.min("low").over(release_window))
        )

    def _dips(self) -> DataFrame:
        """Return the backlog change up to each release, per ``frame`` with a release, plus a leading sentinel frame."""
        first, slot = col("first"), col("slot")
        releases = (
            self._spark.range(1)
            .select(inline(self._tiers))
            .where("blocks > 0")
            .withColumn(
                "first",
                explode(sequence(lit(0), col("blocks") - 1, lit(_BLOCKS_PER_BATCH))),
            )
            .repartition(self._tasks, "number", "first")
            .withColumn(
                "block",
                explode(
                    sequence(first, least(first + _BLOCKS_PER_BATCH, "blocks") - 1)
                ),
            )
            .select("members", self.release(col("block"), col("weight")).alias("slot"))
        )
        sentinel_frame = self._spark.range(1).select(
            lit(-self._frame_slots).cast("long").alias("frame")
        )
        preceding_window = (
            Window.partitionBy("frame")
            .orderBy("slot")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return (
            union_by_name(
                releases.withColumn("frame", slot - slot % self._frame_slots),
                sentinel_frame,
            )
            .repartition(self._tasks, "frame")
            .withColumn(
                "change",
                zeroifnull(F.sum("members").over(preceding_window))
                - (slot - col("frame")),
            )
            .groupBy("frame")
            .agg(collect_list(struct("slot", "change")).alias("dips"))
        )

    def _walk(self, start: Column, heads: Column) -> Column:
        """Simulate from a frame's first release to the next frame's, returning runs of slots assigned to one tier."""
        end = start - start % self._frame_slots + self._frame_slots
        releases = transform(
            self._tiers,
            lambda tier: self._released(tier, end) - self._released(tier, start),
        )
        # A run ends when a tier completes a block or at the next release.
        steps = sequence(lit(0), 2 * _array_sum(releases) + size(self._tiers))

        def simulate_until(stop: Column) -> Column:
            def step(state: Column, _: Column) -> Column:
                def schedule_at(now: Column) -> Column:
                    return when(now < stop, self._served(state, now, stop)).otherwise(
                        state
                    )

                return let(
                    greatest(state.slot, array_min(state.heads.release)), schedule_at
                )

            initial_state = struct(
                start.alias("slot"),
                heads.alias("heads"),
                array().cast(_RUNS_SCHEMA).alias("runs"),
            )
            return aggregate(steps, initial_state, step, lambda state: state.runs)

        return let(self._next_release(end), simulate_until)

    def _served(self, state: Column, now: Column, stop: Column) -> Column:
        """Return the state after serving the earliest-deadline released block from ``now`` up to the next release."""
        until = least(
            stop,
            array_min(F.filter(state.heads.release, lambda release: release > now)),
        )

        def schedule_head(selected: Column) -> Column:
            def append_run(length: Column) -> Column:
                def advance_head(head: Column) -> Column:
                    is_selected = head.tier.number == selected.tier.number
                    return when(
                        is_selected, self._head(head.tier, head.turn + length)
                    ).otherwise(head)

                run = array(
                    struct(selected.tier.weight, selected.turn, now, length)
                ).cast(_RUNS_SCHEMA)
                heads = transform(state.heads, advance_head)
                runs = concat(state.runs, run)
                return struct(
                    (now + length).alias("slot"),
                    heads.alias("heads"),
                    runs.alias("runs"),
                )

            return let(
                least(
                    selected.tier.members - selected.turn % selected.tier.members,
                    until - now,
                ),
                append_run,
            )

        return let(
            array_min(F.filter(state.heads, lambda head: head.release <= now)),
            schedule_head,
        )

    def _head(self, tier: Column, turn: Column) -> Column:
        """Return a tier's next turn, sortable by deadline. An exhausted tier has no further release in the period."""
        block = when(
            turn < tier.members * tier.blocks, call_function("div", turn, tier.members)
        )
        release = coalesce(self.release(block, tier.weight), self.period)
        deadline = self.deadline(block, tier.weight)
        return struct(
            deadline.alias("deadline"),
            tier.alias("tier"),
            release.alias("release"),
            turn.alias("turn"),
        )

    def _released(self, tier: Column, slot: Column) -> Column:
        """Count the blocks that each member of the tier has released before ``slot``."""
        return least(
            tier.blocks,
            _mul_div(slot, tier.weight, greatest(self.period, lit(1)), up=True),
        )

    def _next_release(self, slot: Column) -> Column:
        """Return the first release at or after ``slot``, or the end of the period if there is none."""
        heads = transform(
            self._tiers,
            lambda tier: self._head(tier, tier.members * self._released(tier, slot)),
        )
        return array_min(heads.release)


def _count_turns_taken(latest_col: str) -> Column:
    """Count the turns each tier has taken, given the tiers' last released blocks in descending deadline order."""

    def accumulate_turns(acc: Column, block: Column) -> Column:
        # A pending block counts against its own limit and the limits of all blocks released after it.
        def is_applicable(limit: Column) -> Column:
            return limit.release >= block.release

        def apply_pending(pending: Column) -> Column:
            def decrement_limit(limit: Column) -> Column:
                return when(
                    is_applicable(limit), limit.withField("room", limit.room - pending)
                ).otherwise(limit)

            turns = array_append(
                acc.turns, block.tier.members * block.released - pending
            )
            return struct(
                transform(acc.limits, decrement_limit).alias("limits"),
                turns.alias("turns"),
            )

        return let(
            least(
                block.tier.members, array_min(F.filter(acc.limits, is_applicable).room)
            ),
            apply_pending,
        )

    def build_limits(min_backlog: Column) -> Column:
        return transform(
            latest_col,
            lambda x: struct(
                x.release.alias("release"), (x.low - min_backlog).alias("room")
            ),
        )

    limits = let(array_min(col(latest_col).low), build_limits)
    initial_state = struct(
        limits.alias("limits"), array().cast("array<bigint>").alias("turns")
    )
    return aggregate(latest_col, initial_state, accumulate_turns, lambda acc: acc.turns)


def _mul_div(
    value: Column, multiplier: Column, divisor: Column, up: bool = False
) -> Column:
    """Compute ``value * multiplier / divisor``, rounded down or up. Uses decimals as the product may overflow a long."""
    product = value.cast("decimal(19, 0)") * multiplier
    return call_function("div", product + (divisor - 1) if up else product, divisor)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)
