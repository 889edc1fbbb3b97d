"""A runtime Bloom filter that drops rows which cannot match in a later join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from muster.operators.joins import union_by_name

NUM_BITS_CONF_KEY = "spark.muster.sieve.bits"
DEFAULT_NUM_BITS = 1 << 20

_BITS_PER_KEY = 3


def bloom_might_contain(key_cols: Sequence[str], keys_df: DataFrame) -> Column:
    """Return a predicate that is true whenever ``key_cols`` match a row of ``keys_df``, with few false positives.

    The predicate checks a Bloom filter built in a scalar subquery, and is meant for rows that are expensive to prepare
    for a join. Unlike a semi join, it does not shuffle those rows and has a fixed size, ``spark.muster.sieve.bits``.
    With eight filter bits per key, the false positive rate is about 4%. A severely undersized filter passes every
    row, which costs time but does not affect results.
    """
    spark = keys_df.sparkSession
    n_words = max(
        1, int(spark.conf.get(NUM_BITS_CONF_KEY, str(DEFAULT_NUM_BITS))) // 64
    )

    def hash_key(columns: Sequence[str]) -> tuple[Column, Column]:
        """Return the index of the key's 64-bit word and its bitmask within that word."""
        key_hash = xxhash64(*columns)
        one = lit(1).cast("long")
        mask = lit(0).cast("long")
        for i in range(_BITS_PER_KEY):
            position = (
                shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(call_function("shiftleft", one, position))
        return pmod(key_hash, lit(n_words)), mask

    key_masks = keys_df.select(*hash_key(keys_df.columns)).toDF("word", "bits")
    zero_words = spark.range(n_words, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        union_by_name(key_masks, zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = hash_key(key_cols)
    return get(bloom_filter, word_index.cast("int")).bitwiseAND(mask) == mask
