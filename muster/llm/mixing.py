"""Interleaving sources to target weights by proportionate-fair (Pfair) scheduling, in built-in functions alone.

After Baruah, Cohen, Plaxton and Varvel, "Proportionate progress" (Algorithmica, 1996). Each source is shuffled and
cut into blocks, and the mix has one slot per block. Block ``j`` of a source with share ``w`` is released at slot
``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot goes to the released block that is due
first. Every prefix of ``t`` slots then holds ``w * t`` blocks of the source, give or take less than one.

Sorting by deadline alone would not do, as heavy sources would run ahead. But with whole-number weights the schedule
repeats after as many slots as they sum to, so :mod:`muster.llm.pfair` works out one period and every block looks its
slot up there. The application holds only the distinct weights.

A *mixture* has one row per ``source``, with its ``weight`` and the ``quota`` of blocks to take from it. The row of
the null source stands for all documents whose source is null or has no row of its own.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm.pfair import Schedule, Tier
from muster.llm.tables import stored, unpack_columns
from muster.operators.joins import lookup_join
from muster.operators.numbering import number_rows

BLOCK_ROWS = 4
RANK_BUCKET_BITS = 12


def tempered_mixture(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The mixture in which shares follow ``size ** exponent``, as far as that takes no document twice.

    Every source has a row of its own, however many there are. Large ones are thinned and small ones are taken whole.
    The weights are the quotas themselves, so the mix is one period and the shares are exact at every size.
    """
    sizes = docs.groupBy("source").agg(
        _ceil_div(count("*"), lit(block_rows)).alias("blocks")
    )
    pull = F.pow("blocks", exponent)
    fair = F.round(pull * sizes.agg(F.sum("blocks") / F.sum(pull)).scalar()).cast(
        "long"
    )
    wanted = greatest(least("blocks", fair), lit(1))
    return sizes.select("source", wanted.alias("weight")).withColumn(
        "quota", col("weight")
    )


def weighted_mixture(
    docs: DataFrame, weights: Mapping[str | None, int], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The mixture of these whole-number weights, for as many whole periods as the scarcest source lasts.

    A source without documents or with weight zero is left out, and the others share its part.
    """
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    unit = math.gcd(*weights.values())
    listed = [name for name in weights if name is not None]
    by_name = map_from_arrays(
        lit(listed).cast("array<string>"),
        lit([weights[name] // unit for name in listed]),
    )
    weight = coalesce(by_name[col("source")], lit(weights.get(None, 0) // unit)).cast(
        "long"
    )

    sizes = docs.groupBy(
        when(col("source").isin(listed), col("source")).alias("source")
    ).count()
    lasts = when(weight > 0, _int_div(_ceil_div(col("count"), lit(block_rows)), weight))
    periods = greatest(F.min(lasts).over(Window.partitionBy()), lit(1))
    return sizes.select(
        "source", weight.alias("weight"), (weight * periods).alias("quota")
    )


def interleave(
    docs: DataFrame, mixture: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Add each document's ``block`` of its source, and that block's ``release``, ``deadline`` and ``slot``.

    ``target_share`` is the source's share of the slots, ``in_mix`` tells whether the block is within its quota, and
    ``position`` is the unique number by which to sort the mix. A source that has fewer blocks than its quota leaves
    its later slots empty.

    Every row comes back, and no rows give no rows. A source without weight has nulls and is not in the mix. Repeated
    rows get a position each. Ids and texts, null or not and of any length, only seed the order within their source.
    A column with an added one's name is replaced, and the columns that are read afterwards are shuffled once.
    """
    own = {f"_{at}": name for at, name in enumerate(docs.columns)}
    ticket = struct("source", xxhash64(lit(seed), "doc_id", "text").alias("draw"))
    # Typed as it will be read back, with nullable fields. A cast within the join would shuffle the rows again.
    ((_, stored_type),) = docs.select(ticket).dtypes
    drawn = docs.select("*", ticket.cast(stored_type)).toDF(*own, "ticket")

    # Only rows that agree in source, id and text hold the same ticket, and they take its places in turn.
    places = _assign_slots(
        drawn.select("ticket"), _build_mixture_plan(mixture), block_rows
    )
    by_ticket = places.groupBy("ticket").agg(
        sort_array(collect_list("place")).alias("places")
    )
    repeat = row_number().over(Window.partitionBy("ticket").orderBy("ticket"))
    placed = drawn.withColumn("repeat", repeat).join(by_ticket.hint("merge"), "ticket")
    return unpack_columns(
        placed.withColumn(
            "row", struct(*(col(column).alias(name) for column, name in own.items()))
        ),
        {
            name: element_at("places", col("repeat"))[name]
            for name in places.schema["place"].dataType.names
        },
    )


def _assign_slots(tickets: DataFrame, plan: DataFrame, block_rows: int) -> DataFrame:
    """Each ``ticket`` with a ``place`` in the mix, which is a struct of all that :func:`interleave` adds."""
    shared_lane = plan.where("source IS NULL").select("lane").scalar()
    laned = lookup_join(
        tickets.select("ticket", "ticket.source"),
        plan.select("source", "lane"),
        ["source"],
    )
    laned = stored(
        laned.select("ticket", coalesce("lane", shared_lane, lit(-1)).alias("lane")),
        "mix-tickets",
    )
    tiers = _tiers(plan.join(laned.groupBy("lane").count(), "lane", "left"), block_rows)
    schedule = Schedule(tickets.sparkSession, tiers)
    slots = stored(
        schedule.slots().withColumnRenamed("slot", "first_slot"), "mix-slots"
    )

    weight = nullif(col("weight"), lit(0))
    block = _int_div(col("rank"), lit(block_rows))
    turn = block % weight * col("members") + col("member") - 1
    ranked = lookup_join(
        _rank_within_sources(laned.select("*", "ticket.draw")), plan, ["lane"]
    ).withColumn("turn", turn)
    slot = _int_div(block, weight) * schedule.period + col("first_slot")
    place = struct(
        (weight / schedule.period).alias("target_share"),
        block.alias("block"),
        schedule.release(block, weight).alias("release"),
        schedule.deadline(block, weight).alias("deadline"),
        slot.alias("slot"),
        (slot * block_rows + col("rank") % block_rows).alias("position"),
        coalesce(block < col("quota"), lit(False)).alias("in_mix"),
    )
    return lookup_join(ranked, slots, ["weight", "turn"]).select(
        "ticket", place.alias("place")
    )


def _build_mixture_plan(mixture: DataFrame) -> DataFrame:
    """The mixture, each source with a ``lane`` number and which ``member``, from 1, of its tier's ``members`` it is."""
    mixture = stored(
        mixture.select(
            "source", zeroifnull("weight").cast("long").alias("weight"), "quota"
        ),
        "mixture",
    )
    sizes = mixture.groupBy("weight").agg(count("*").alias("members"))
    members = lookup_join(
        number_rows(mixture, ["source"], ["weight"], "member"), sizes, ["weight"]
    )
    return stored(members.withColumn("lane", monotonically_increasing_id()), "mix-plan")


def _tiers(counted: DataFrame, block_rows: int) -> list[Tier]:
    """The tiers in the order of their first sources."""
    blocks = least("weight", _ceil_div(zeroifnull(F.max("count")), lit(block_rows)))
    first = F.min(struct("source")).alias("first")
    tiers = counted.where("weight > 0").groupBy("weight", "members").agg(blocks, first)
    return [Tier(*tier) for tier in tiers.orderBy("first").drop("first").collect()]


def _rank_within_sources(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 0 in each lane by ``draw``.

    The draws are uniform, so their leading bits cut even the largest lane into equal, ordered buckets. Each is ranked
    by itself and shifted by the sizes of those before it.
    """
    bucketed = rows.withColumn("bucket", shiftright("draw", 64 - RANK_BUCKET_BITS))
    through = F.sum("count").over(Window.partitionBy("lane").orderBy("bucket"))
    shifts = (
        bucketed.groupBy("lane", "bucket")
        .count()
        .withColumn("before", through - col("count"))
    )
    place = row_number().over(Window.partitionBy("lane", "bucket").orderBy("draw"))
    return bucketed.join(shifts.hint("merge"), ["lane", "bucket"]).withColumn(
        "rank", col("before") + place - 1
    )


def _int_div(number: Column, by: Column) -> Column:
    return call_function("div", number, by)


def _ceil_div(number: Column, by: Column) -> Column:
    return _int_div(number + by - 1, by)
