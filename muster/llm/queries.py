"""Queries that run each operator with default parameters on a data directory's full ``documents`` or ``pages`` table."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from muster.llm.bpe import encode, load_vocabulary
from muster.llm.class_model import score, train
from muster.llm.credentials import STRONG_KINDS, find_credentials, format_spans
from muster.llm.hamming_groups import group_by_fingerprint
from muster.llm.line_spread import remove_cross_site_lines
from muster.llm.main_text import extract_main_text
from muster.llm.mixing import interleave, tempered_mixture
from muster.llm.near_duplicates import group_near_duplicates
from muster.llm.quality import LINE_RULES, apply_quality_rules
from muster.llm.search import search
from muster.llm.simhash import fingerprint_to_hex
from muster.llm.tables import read_table


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong credential counts by kind, a hash of those spans, and all reported spans.

    An assignment's span runs from the start of its name to the end of its value.
    """
    strong_spans = F.filter("credentials", lambda span: span.strong)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("credentials", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_credentials(
        read_table(spark, data_dir, "documents"), with_names=True
    ).select(
        "doc_id",
        *map(count_spans, STRONG_KINDS),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("credentials")).alias("spans"),
        size(array_compact("credentials.partner_start")).cast("long").alias("n_linked"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents")
    return interleave(docs, tempered_mixture(docs)).select(
        "doc_id",
        "source",
        "target_share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document."""
    cleaned = remove_cross_site_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_removed", "clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and counts of removed lines and characters."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = [*(f"n_{rule}_lines" for rule in LINE_RULES), "lost_chars"]
    results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability from a model trained on a 90% split. The rest, and null ids, are ``held_out``."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    docs = read_table(spark, data_dir, "documents")
    scores = score(docs, train(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its little-endian token ids and decoded text."""
    vocabulary = load_vocabulary()

    # Chained directly onto the encoder, this UDF runs in the same Python worker and avoids transferring the token ids.
    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            id_digests = [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ]
            text_digests = [
                hashlib.sha256(text.encode()).hexdigest()
                for text in vocabulary.decode(id_lists)
            ]
            columns = [
                id_lists.value_lengths().cast(pa.int64()),
                pa.array(id_digests),
                pa.array(text_digests),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", compute_digests(encode("text", vocabulary)).alias("digests")
    ).select("doc_id", "digests.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-matching documents for each ``benchmark`` item, the likeliest sources of contamination."""
    hits = search(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.select("item_id", "rank", "doc_id", "score")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and its connected component of near-identical fingerprints."""
    grouped = group_by_fingerprint(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))
