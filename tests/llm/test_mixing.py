"""Tests for source mixing, checked against a brute-force reference schedule."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from muster.llm.mixing import interleave, tempered_mixture, weighted_mixture
from muster.llm.pfair import Schedule, Tier
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_passthrough_columns,
    collect_and_check_passthrough,
    documents,
)


def make_docs_by_source_size(**sizes: int) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [(doc_id, "text", source) for doc_id, source in enumerate(sources)]


def compute_schedule_brute_force(
    shares: dict[str, Fraction], num_slots: int
) -> list[str]:
    block_counts, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source in sorted(shares)
            if math.floor(block_counts[source] / shares[source]) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: math.ceil(
                    (block_counts[source] + 1) / shares[source]
                ),
            )
        )
        block_counts[order[-1]] += 1
    return order


def test_every_prefix_is_within_one_block_of_target_share(spark):
    # Scheduling by deadline alone would give the heavy source the first seven slots, over three blocks above target.
    weights = {"heavy": 7, "b": 1, "c": 1, "d": 1, "e": 1, "f": 2, "unwanted": 0}
    docs_df = documents(
        spark,
        make_docs_by_source_size(
            heavy=90, b=8, c=9, d=30, e=8, f=20, unwanted=3, unlisted=3
        ),
    )
    mix_rows = (
        interleave(
            docs_df, weighted_mixture(docs_df, weights, block_rows=2), block_rows=2
        )
        .toArrow()
        .to_pylist()
    )

    selected_rows = sorted(
        (row for row in mix_rows if row["in_mix"]), key=lambda row: row["position"]
    )
    shares = {
        source: Fraction(weight, 13) for source, weight in weights.items() if weight
    }
    order = [row["source"] for row in selected_rows[::2]]
    assert [row["position"] for row in selected_rows] == list(range(4 * 13 * 2))
    assert order == compute_schedule_brute_force(shares, 4 * 13)
    assert all(
        abs(order[:t].count(source) - share * t) < 1
        for t in range(53)
        for source, share in shares.items()
    )
    assert all(
        row["release"] <= row["slot"] < row["deadline"]
        for row in mix_rows
        if row["source"] in shares
    )
    assert {row["source"] for row in mix_rows if row["slot"] is None} == {
        "unwanted",
        "unlisted",
    }


def test_positions_are_unique_and_independent_of_partitioning(spark):
    docs_df = add_passthrough_columns(
        documents(spark, [*make_docs_by_source_size(a=60, b=10), *EDGE_CASE_ROWS]),
        "slot",
        "Position",
    )
    mixture_df = tempered_mixture(docs_df)
    baseline_rows, repartitioned_rows = (
        sorted(
            collect_and_check_passthrough(interleave(input_df, mixture_df)),
            key=lambda row: row["position"],
        )
        for input_df in (docs_df, docs_df.repartition(3))
    )
    assert baseline_rows == repartitioned_rows and len(
        {row["position"] for row in baseline_rows}
    ) == 70 + len(EDGE_CASE_ROWS)
    assert {row["source"] for row in baseline_rows if not row["in_mix"]} == {"a"}


def assert_mix_matches_quotas(
    mix_rows: list[dict], quotas: dict[str | None, int]
) -> None:
    """Assert that slots are contiguous, sources meet their quotas and each block is scheduled within its window."""
    total_slots = sum(quotas.values())
    selected_rows = [row for row in mix_rows if row["in_mix"]]
    blocks = {(row["slot"], row["source"], row["block"]) for row in selected_rows}
    assert sorted(slot for slot, *_ in blocks) == list(range(total_slots))
    assert Counter(source for _, source, _ in blocks) == quotas
    assert len({row["position"] for row in mix_rows}) == len(mix_rows)
    for row in mix_rows:
        share = Fraction(quotas[row["source"]], total_slots)
        assert row["target_share"] == float(share)
        assert math.floor(row["block"] / share) == row["release"] <= row["slot"]
        assert row["slot"] < row["deadline"] == math.ceil((row["block"] + 1) / share)


def test_tempering_downsamples_only_large_sources(spark):
    mixture_df = tempered_mixture(
        documents(spark, make_docs_by_source_size(large=81, medium=16, x=2, y=1, z=1)),
        block_rows=1,
    )
    assert rows(mixture_df) == [
        ("large", 55, 55),
        ("medium", 16, 16),
        ("x", 2, 2),
        ("y", 1, 1),
        ("z", 1, 1),
    ]


def test_quotas_and_deadlines_hold_for_thousands_of_sources(spark):
    tail_sizes = {f"site{n}": 1 + n % 3 for n in range(3_000)}
    docs_df = documents(
        spark,
        [*make_docs_by_source_size(large=2_500, **tail_sizes), (-1, "text", None)],
    )
    mix_rows = (
        interleave(docs_df, tempered_mixture(docs_df, block_rows=1), block_rows=1)
        .toArrow()
        .to_pylist()
    )
    large_quota = round(
        8_501 * 50 / (50 + 1 + sum(map(math.sqrt, tail_sizes.values())))
    )
    assert_mix_matches_quotas(mix_rows, {"large": large_quota, None: 1, **tail_sizes})


def test_equal_sized_sources_are_not_downsampled_in_large_mix(spark):
    sizes = {f"site{n}": 44 for n in range(900)}
    docs_df = documents(spark, make_docs_by_source_size(**sizes))
    mix_rows = interleave(docs_df, tempered_mixture(docs_df)).toArrow().to_pylist()
    assert sum(row["in_mix"] for row in mix_rows) == 39_600
    assert_mix_matches_quotas(mix_rows, dict.fromkeys(sizes, 11))


def test_schedules_very_large_weights(spark):
    docs_df = documents(spark, make_docs_by_source_size(a=9, b=2))
    mix_rows = (
        interleave(docs_df, weighted_mixture(docs_df, {"a": 10**12, "b": 1}))
        .toArrow()
        .to_pylist()
    )
    assert len({row["position"] for row in mix_rows if row["in_mix"]}) == 11
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in mix_rows)


def test_period_of_ten_billion_slots_does_not_overflow(spark):
    weight = 7 * 10**9 + 1
    schedule = Schedule(spark, [Tier(weight, 1, 1), Tier(3 * 10**9, 1, 1)])
    block_df = spark.range(weight - 2, weight - 1)
    window_df = block_df.select(
        *(
            bound(block_df.id, lit(weight))
            for bound in (schedule.release, schedule.deadline)
        )
    )
    assert rows(window_df.toDF("release", "deadline")) == [(10**10 - 2, 10**10)]


@pytest.mark.parametrize(
    "seed, frame_slots", [(0, 1), (1, 2), (2, 7), (3, 7), (4, 64), (5, 1)]
)
def test_framed_schedule_matches_sequential_schedule(spark, seed, frame_slots):
    rng = random.Random(seed)
    weights = [*rng.sample(range(1, 12), 7), *rng.sample(range(12, 150), 5)]
    rng.shuffle(weights)
    # With an odd seed, some sources run out of blocks and leave slots empty.
    tiers = [
        Tier(w, rng.choice([1, 1, 2, 9]), rng.randint(0, w) if seed % 2 else w)
        for w in weights
    ]

    period = sum(tier.weight * tier.members for tier in tiers)
    slot_counts = Counter()
    expected = []
    for slot in range(period):
        next_blocks = {
            tier: slot_counts[tier] // tier.members
            for tier in tiers
            if slot_counts[tier] < tier.members * tier.blocks
        }
        if released := [
            tier
            for tier, block in next_blocks.items()
            if block * period // tier.weight <= slot
        ]:
            next_tier = min(
                released,
                key=lambda tier: math.ceil(
                    Fraction((next_blocks[tier] + 1) * period, tier.weight)
                ),
            )
            expected.append((next_tier.weight, slot_counts[next_tier], slot))
            slot_counts[next_tier] += 1
    assert rows(Schedule(spark, tiers, frame_slots).slots()) == sorted(expected)


def test_text_column_is_shuffled_once_and_only_when_selected(spark, tmp_path, capsys):
    def count_text_shuffles(*columns: str) -> int:
        mix_df.where("in_mix").select(*columns).explain("formatted")
        return len(
            re.findall(r"\) Exchange\nInput .*\b(?:_1|text)#", capsys.readouterr().out)
        )

    documents(spark, make_docs_by_source_size(a=9, b=2)).write.parquet(
        str(tmp_path / "documents")
    )
    docs_df = spark.read.parquet(str(tmp_path / "documents"))
    mix_df = interleave(docs_df, tempered_mixture(docs_df))
    assert (
        count_text_shuffles("doc_id", "position"),
        count_text_shuffles("text", "position"),
    ) == (0, 1)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_rejects_invalid_weights(spark, weights):
    docs_df = documents(spark, make_docs_by_source_size(a=1, b=1))
    with pytest.raises(ValueError, match="weights"):
        interleave(docs_df, weighted_mixture(docs_df, weights))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert rows(interleave(docs_df, tempered_mixture(docs_df))) == []
