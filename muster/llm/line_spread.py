"""Removing lines that many different sites share, in built-in functions alone.

How often a line occurs says little, since one site may repeat it on a million pages. On how many sites it occurs
says much more. That spread is estimated for every line by a HyperLogLog sketch, whose size is fixed however hot the
line is, and is counted exactly only for the few lines that the estimate cannot place on one side of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from muster.functions.binding import let
from muster.llm.tables import packed, stored, unpack_columns
from muster.llm.words import WHITE_SPACE, indices, split_lines
from muster.operators.joins import lookup_join

MIN_SITES = 5
SKETCH_BITS = 10
# An estimate is trusted only beyond this many standard errors from the threshold.
ERROR_MARGIN_SIGMAS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Add ``clean_text``, which lacks the lines found on ``min_sites`` sites or more, ``n_lines`` and ``n_removed``.

    Lines are compared by a 64-bit hash, without the white space at their ends. Blank lines stay. With ``keep_first``
    a line also stays in the document of the smallest ``doc_id`` that has it, so that a text which is mirrored on many
    sites survives once.

    Every row comes back, also if repeated or emptied, and no rows give no rows. A null site counts as no site, though
    its documents lose lines like any other. A null text stays null and has no lines. A null id is never the first.
    A column with an added one's name is replaced.
    """
    occurrences = stored(explode_line_occurrences(docs, site), "lines")
    doomed = lookup_join(
        occurrences,
        stored(find_cross_site_lines(occurrences, min_sites), "widespread"),
        ["line"],
        "inner",
    )
    if keep_first:
        doomed = doomed.where("(doc.id = first_doc_id) IS NOT TRUE")
    removals = doomed.groupBy("doc").agg(collect_set("line_no").alias("removed"))

    text = col("row")["text"]
    removed = col("removed")

    def remaining(own: Column) -> Column:
        return array_join(
            transform(array_except(indices(size(own)), removed), lambda at: own[at]),
            "\n",
        )

    return unpack_columns(
        lookup_join(packed(docs, doc=_document_key()), removals, ["doc"]),
        {
            "clean_text": when(removed.isNull(), text).otherwise(
                let(split_lines(text), remaining)
            ),
            "n_lines": zeroifnull(array_size(split_lines(text))).cast("long"),
            "n_removed": zeroifnull(array_size(removed)).cast("long"),
        },
    )


def explode_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """One row for each line with a word: its ``doc``, ``site``, ``line_no`` from 0, and its hash as ``line``."""
    keyed = docs.select(
        _document_key().alias("doc"), col(site).cast("string").alias("site"), "text"
    )
    split = keyed.select(
        "doc", "site", posexplode(split_lines(col("text"))).alias("line_no", "content")
    )
    content = btrim("content", lit(WHITE_SPACE))
    return split.where(content != "").select(
        "doc", "site", "line_no", xxhash64(content).alias("line")
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Each ``line`` of :func:`line_occurrences` that is on ``min_sites`` sites or more, with its ``first_doc_id``."""
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    estimates = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg(site_hash, sketch_bits)).alias("sites"),
        F.min("doc.id").alias("first_doc_id"),
    )
    margin = math.ceil(
        min_sites * ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits)
    )
    plausible = stored(
        estimates.where(col("sites") >= min_sites - margin), "line-spread"
    )
    certain = col("sites") >= min_sites + margin

    counted = (
        lookup_join(occurrences, plausible.where(~certain), ["line"], "inner")
        .groupBy("line", "first_doc_id")
        .agg(count_distinct("site").alias("sites"))
    )
    return (
        plausible.where(certain)
        .unionByName(counted.where(col("sites") >= min_sites))
        .drop("sites")
    )


def _document_key() -> Column:
    """Tells documents apart even where ids repeat or are null. Rows that agree in it lose the same lines."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))
