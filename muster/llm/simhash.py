"""SimHash fingerprints and the search for near ones, in built-in functions alone.

After Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and Manku, Jain and
Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    col,
    greatest,
    least,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from muster.functions.binding import let
from muster.llm.block_tables import FINGERPRINT_BITS, TILE_SIZE, neighbourhoods
from muster.llm.tables import packed, stored, unpack_columns
from muster.llm.words import indices, shingle_at, whole_text, split_words
from muster.operators.joins import lookup_join

# An edit spoils fewer pairs of words than longer terms, while single words would make all texts of one language alike.
TERM_WORDS = 2
# Reaches most texts with 75% of their five-word shingles in common. For billions of texts, 3 is far cheaper.
RADIUS = 8

# Votes are counted for eight bits at once, one in each byte of a long, which holds this many without overflow.
_MAX_HASHES_PER_CHUNK = 127
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def simhash(text: Column | str, width: int = TERM_WORDS) -> Column:
    """The 64-bit fingerprint of the whole text, which depends on nothing else and needs no shuffle.

    The terms are the lower-cased runs of ``width`` words, or all words as one term if there are fewer, and a term
    weighs as much as it occurs. Each adds its weight to the bits that are set in its hash and takes it from the
    others. The bits that end up positive are set. A tie gives 0, and so a null text or one without words gives 0.
    """

    def of_words(own: Column) -> Column:
        terms = least(size(own), greatest(size(own) - (width - 1), lit(1)))

        def count_run(ones: Column, run: Column) -> Column:
            starts = sequence(
                run * _MAX_HASHES_PER_CHUNK,
                least((run + 1) * _MAX_HASHES_PER_CHUNK, terms) - 1,
            )
            hashes = transform(
                starts, lambda start: xxhash64(*shingle_at(own, start, width))
            )
            return let(
                let(hashes, _byte_counters),
                lambda counters: _add_bit_counts(ones, counters),
            )

        runs = indices(ceil(terms / _MAX_HASHES_PER_CHUNK).cast("int"))
        ones = aggregate(
            runs, array_repeat(lit(0).cast("long"), FINGERPRINT_BITS), count_run
        )
        return _bits_to_long(
            transform(ones, lambda ayes, bit: when(ayes - (terms - ayes) > 0, bit))
        )

    return let(split_words(lower(whole_text(text))), of_words)


def hamming_distance(one: str, other: str) -> Column:
    """In how many bits the fingerprints in two columns differ."""
    return bit_count(col(one).bitwiseXOR(col(other)))


def hamming_similarity(one: str, other: str) -> Column:
    """The share of bits in which two fingerprints agree. Unrelated texts agree in about half."""
    return 1 - hamming_distance(one, other) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def link_fingerprints(
    docs: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` with the same ``fingerprint``, and ``n_links``.

    That is the number of other rows whose fingerprint is within ``radius`` bits. They are counted and never paired.
    Every row comes back, and no rows give no rows. Repeated rows link to each other, a null id is skipped for the
    class id, and a null fingerprint has no class and no links. A column with an added one's name is replaced.

    A link is an estimate of likeness. At the default radius partial copies may link too, and so does one in four
    billion pairs of random fingerprints.
    """
    rows = packed(docs, fingerprint=col("fingerprint"), doc_id=col("doc_id"))
    known = rows.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    classes = stored(
        known.agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")),
        "fingerprints",
    )

    def all_copies(others: Column) -> Column:
        return aggregate(
            others, lit(0).cast("long"), lambda total, other: total + other.copies
        )

    found = neighbourhoods(
        classes.select("fingerprint", "copies"), radius, all_copies, tile_size
    )
    near = found.groupBy("fingerprint").agg(F.sum("near").alias("near"))
    linked = lookup_join(
        rows, classes.join(near, "fingerprint", "left"), ["fingerprint"]
    )
    links = zeroifnull(col("copies") - 1) + zeroifnull("near")
    return unpack_columns(linked, {"class_id": col("class_id"), "n_links": links})


def find_near_pairs(
    distinct: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """All pairs ``a < b`` within ``radius`` bits among the distinct, non-null values of ``fingerprint``.

    A crowd of near copies has very many. Where their number is enough, use :func:`link_fingerprints`.
    """
    found = neighbourhoods(
        distinct.select("fingerprint"),
        radius,
        lambda others: others.fingerprint,
        tile_size,
    )
    return found.selectExpr(
        "fingerprint AS a", "explode(filter(near, other -> other > fingerprint)) AS b"
    )


def compare_revisions(texts: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How far an edit moves each document's fingerprint, beside how far away another document's lies.

    ``texts`` has ``doc_id``, ``text``, its ``edited_text``, and as ``next_text`` the ``text`` of some row. Each row
    gives one, with ``n_chars``, ``edited_sha256``, both fingerprints in hex, the :func:`likeness` ``near_edited`` and
    ``near_next``, and the columns of :func:`link_fingerprints`. Null texts are empty and other columns are ignored.
    """
    own, edited, following = map(whole_text, ["text", "edited_text", "next_text"])
    prints = texts.select(
        "doc_id",
        length(own).cast("long").alias("n_chars"),
        sha2(own, 256).alias("sha256"),
        sha2(edited, 256).alias("edited_sha256"),
        sha2(following, 256).alias("next_sha256"),
        simhash("text").alias("fingerprint"),
        simhash("edited_text").alias("edited_fingerprint"),
    )
    prints = stored(prints, "fingerprints")
    by_text = prints.selectExpr(
        "sha256 AS next_sha256", "fingerprint AS next_fingerprint"
    ).distinct()
    return lookup_join(
        link_fingerprints(prints.drop("sha256"), radius), by_text, ["next_sha256"]
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex("fingerprint").alias("fingerprint"),
        fingerprint_to_hex("edited_fingerprint").alias("edited_fingerprint"),
        hamming_similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        hamming_similarity("fingerprint", "next_fingerprint").alias("near_next"),
        "class_id",
        "n_links",
    )


def _byte_counters(hashes: Column) -> Column:
    """Eight longs. Byte ``j`` of long ``k`` counts the hashes whose bit ``8 * j + k`` is set."""

    def counter(shift: int) -> Column:
        def add(total: Column, term: Column) -> Column:
            return total + shiftrightunsigned(term, shift).bitwiseAND(
                _LOW_BIT_OF_EACH_BYTE
            )

        return aggregate(hashes, lit(0).cast("long"), add)

    return array(*map(counter, range(8)))


def _add_bit_counts(ones: Column, counters: Column) -> Column:
    def add(count: Column, bit: Column) -> Column:
        return count + call_function(
            "shiftright", counters[bit.bitwiseAND(7)], bit.bitwiseAND(56)
        ).bitwiseAND(0xFF)

    return transform(ones, add)


def _bits_to_long(bits: Column) -> Column:
    """The long in which the bits of these numbers are set. Nulls are skipped."""
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    return aggregate(
        array_compact(bits),
        zero,
        lambda x, bit: x.bitwiseOR(call_function("shiftleft", one, bit)),
    )
