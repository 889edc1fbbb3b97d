"""Cluster near-duplicate documents by the similarity of their word shingle sets.

Exact duplicates are first collapsed into one node. An LSH forest generates a bounded number of candidates per node,
which are verified against the full shingle sets. Regions too dense for the forest to generate every pair then get an
exact search. Texts are hashed map-side, and shingle sets are stored or shuffled only for texts that have a candidate.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from muster.llm.batches import slice_batches
from muster.llm.components import label_components
from muster.llm.crowds import find_remaining_edges
from muster.llm.lsh_forest import (
    generate_candidate_pairs,
    find_neighbourhoods,
    compute_tree_paths,
)
from muster.llm.minhash import compute_shingle_sets
from muster.llm.tables import packed, stored, unpack_columns
from muster.llm.words import has_word, whole_text
from muster.operators.joins import lookup_join
from muster.operators.small import broadcast_if_small
from muster.operators.snapshots import deduplicate_by_key

SIMILARITY_THRESHOLD_PERCENT = 75


def group_near_duplicates(
    docs: DataFrame, threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id``, ``component_size`` (in rows) and ``kept``.

    Documents are linked when the Jaccard similarity of their five-word shingles, as 64-bit hashes, is at least
    ``threshold_percent``. The forest is tuned for thresholds of 75 and above. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and the document with that id is flagged as ``kept``.

    All rows are preserved, and empty input gives empty output. Null or blank texts are never linked. Each row is
    matched on its own text, so duplicate rows get identical results. A row with a null id can connect other documents
    but is never kept, and a component with only such rows has a null id. Existing columns with the same names as the
    output columns are replaced.
    """
    component_id = coalesce("least_id", "doc_id")
    return unpack_columns(
        _with_components(docs, threshold_percent),
        {
            "n_shingles": zeroifnull("n_shingles").cast("long"),
            "component_id": component_id,
            "component_size": coalesce("rows", lit(1)),
            "kept": coalesce(col("doc_id") == component_id, lit(False)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_percent: int = SIMILARITY_THRESHOLD_PERCENT
) -> DataFrame:
    """Keep exactly one row per component of :func:`group_near_duplicates`, even with duplicate or null ids.

    The row with the smallest id is kept, with ties broken by the greatest text digest. Rows without words are all
    kept. The rest are shuffled once, by id and text, so a large group of duplicates is spread over all tasks.
    """
    texts, labels = _cluster_texts(docs, threshold_percent)
    # Invert the id so that the smallest id ranks highest while null still ranks lowest.
    precedence = struct(bitwise_not("doc_id"), "key")
    representatives = (
        texts.join(labels, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(max_by(_document_key(col("key")), precedence).alias("identity"))
    )
    distinct_docs = deduplicate_by_key(
        packed(docs, identity=_document_key(_key(whole_text()))), ["identity"]
    )
    deduplicated = distinct_docs.join(
        stored(representatives.select("identity"), "survivors"), "identity"
    )
    return unpack_columns(deduplicated, {}).union(docs.where(~has_word(whole_text())))


def _cluster_texts(
    docs: DataFrame, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the non-blank texts from :func:`_deduplicate_texts` and their labels from :func:`_label_components`."""
    keyed = docs.select("doc_id", whole_text().alias("text")).withColumn(
        "key", _key(col("text"))
    )
    texts = stored(_deduplicate_texts(keyed), "texts").where("n_shingles > 0")
    return texts, _label_components(keyed, texts, threshold_percent)


def _with_components(docs: DataFrame, threshold_percent: int) -> DataFrame:
    """Pack the documents and, for non-blank texts, add their component's ``least_id`` and row count (``rows``)."""
    texts, labels = _cluster_texts(docs, threshold_percent)
    by_component = texts.join(labels, "node").groupBy("component")
    component_stats = by_component.agg(
        F.min("doc_id").alias("id"), F.sum("rows").alias("all")
    )
    assignments = texts.join(
        lookup_join(labels, component_stats, ["component"]), "node", "left"
    ).select(
        "key",
        "n_shingles",
        coalesce("id", "doc_id").alias("least_id"),
        coalesce("all", "rows").alias("rows"),
    )
    return lookup_join(
        packed(docs, doc_id=col("doc_id"), key=_key(whole_text())),
        stored(assignments, "verdicts"),
        ["key"],
    )


def _label_components(
    keyed: DataFrame, texts: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    neighbourhoods = stored(find_neighbourhoods(texts), "neighbourhoods")
    shingle_sets = stored(
        _get_candidate_shingles(keyed, texts.join(neighbourhoods, "node")),
        "shingle-sets",
    )
    edges = stored(
        _verify_pairs(
            generate_candidate_pairs(neighbourhoods), shingle_sets, threshold_percent
        ),
        "links",
    )
    labels = stored(label_components(edges), "components")

    dense_nodes = shingle_sets.where("crowded").join(
        broadcast_if_small(labels), "node", "left"
    )
    remaining_edges = stored(
        find_remaining_edges(dense_nodes, threshold_percent), "late-links"
    )
    if remaining_edges.isEmpty():
        return labels
    return stored(
        label_components(remaining_edges.union(labels.where("node <> component"))),
        "components",
    )


def _key(text: Column) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _document_key(key: Column) -> Column:
    return struct(col("doc_id").cast("long").alias("doc_id"), key.alias("key"))


def _deduplicate_texts(keyed: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, smallest ``doc_id``, count (``rows``) and tree paths."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"])
            columns = {
                "key": batch["key"],
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_shingles": shingle_sets.value_lengths(),
            }
            yield pa.record_batch(columns | compute_tree_paths(shingle_sets))

    schema = (
        "key binary, doc_id long, n_shingles int, heads array<long>, tails array<int>"
    )
    sketch_aggs = [
        any_value(name).alias(name) for name in ("n_shingles", "heads", "tails")
    ]
    return (
        keyed.mapInArrow(compute_sketches, schema)
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("rows"), *sketch_aggs)
        .withColumn("node", monotonically_increasing_id())
    )


def _get_candidate_shingles(keyed: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Return each candidate node's ``shingles`` and whether it is in a dense region of any tree (``crowded``)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", compute_shingle_sets(batch["text"])
            )

    candidates = broadcast_if_small(
        neighbourhoods.select("key", "node", (size("crowds") > 0).alias("crowded"))
    )
    deduplicated = deduplicate_by_key(
        keyed.join(candidates, "key").select("node", "crowded", "text"), ["node"]
    )
    return deduplicated.mapInArrow(
        shingle_batches, "node long, crowded boolean, shingles array<long>"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs,
            shingle_sets.select(
                col("node").alias(side), col("shingles").alias(f"of_{side}")
            ),
            [side],
        )
    overlap = size(array_intersect("of_a", "of_b")).cast("long")
    total_size = size("of_a").cast("long") + size("of_b")
    return pairs.where(
        (100 + threshold_percent) * overlap >= threshold_percent * total_size
    ).select("a", "b")
