"""Exact top-k lexical search that uses max-sketch upper bounds to prune documents before scoring.

Based on Bruch, Nardini, Ingber and Liberty, "An approximate algorithm for maximum inner product search over streaming
sparse vectors" (TOIS 2023). A document's terms are hashed to the coordinates of a fixed-size sketch, each of which
stores the maximum impact hashed to it. Looking up a query's terms in the sketch gives an upper bound on the score.
Documents are scored exactly in descending order of that bound, until it drops below the current k-th best score.

Queries are sent to the document partitions in bounded blocks, so neither texts nor postings are ever shuffled.

Scores are integer BM25 with ``k1 = 2`` and ``b = 0.5``. Given ``N`` documents with ``L`` terms in total, a term with
document frequency ``df`` that occurs ``tf`` times in a document of ``n`` terms adds ``weight * impact`` to that
document's score::

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = (10 ** 9 * tf) div (1000 * tf + 20 * (50 + (50 * n * N) div L))
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
    zeroifnull,
)

from muster.llm.batches import TokenizedTexts, slice_batches, split_words
from muster.llm.tables import packed, stored, unpack_columns
from muster.llm.words import whole_text
from muster.operators.joins import union_by_name
from muster.operators.small import create_local_df

TOP_K = 50
MAX_IMPACT = 10**6

# Quantization step: a sketch stores each impact in one byte, rounded up to a multiple of this value.
_IMPACT_STEP = math.ceil(MAX_IMPACT / 255)
# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
_NUM_MERGE_GROUPS = 256


@dataclass(frozen=True)
class SearchSizing:
    """Sketch and batch sizes. These settings affect performance only, never results."""

    sketch_width: int = 4096
    sketched_rows: int = 4096
    block_queries: int = 4096
    block_bytes: int = 8 << 20


class CorpusStats(NamedTuple):
    """The number of ``documents`` with at least one term, and the total number of ``terms``, including repeats."""

    documents: int
    terms: int


class Query(NamedTuple):
    """The distinct ``terms`` of a query, as indices into its block's vocabulary, and their ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = TOP_K,
    sizing: SearchSizing = SearchSizing(),
) -> DataFrame:
    """Return each row of ``queries`` once per top-``k`` document, adding a 1-based ``rank``, ``doc_id`` and ``score``.

    Both inputs need a ``text`` column, which is never truncated. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Repeated query terms count once. Only positive scores are ranked, so a null or
    empty text never matches, and the result is empty if either input is. Ties are broken by ``doc_id``, nulls first.
    Duplicate rows are preserved, so a duplicate document can take two ranks and a duplicate query gets its results
    twice. Other document columns are ignored. Query columns pass through, unless an added column with the same name
    replaces them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    query_key = unhex(sha2(whole_text(), 256))
    distinct_queries = stored(
        queries.select(query_key.alias("query"), whole_text().alias("text")).distinct(),
        "queries",
    )
    n_queries, n_bytes = distinct_queries.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    n_blocks = max(
        1,
        math.ceil(n_queries / sizing.block_queries),
        math.ceil(n_bytes / sizing.block_bytes),
    )

    blocks = (
        distinct_queries.where(pmod(xxhash64("query"), lit(n_blocks)) == i).toArrow()
        for i in range(n_blocks)
    )
    hits = union_by_name(
        *(stored(_search_block(texts, block, k, sizing), "hits") for block in blocks)
    )
    joined = packed(queries, query=query_key).join(hits, "query")
    return unpack_columns(
        joined, {name: col(name) for name in ("rank", "doc_id", "score")}
    )


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Normalize non-null texts and split them into terms."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


class SketchedTexts:
    """Max-sketches and exact impacts for a batch of documents, indexed for queries that share a ``vocabulary``."""

    def __init__(
        self,
        texts: pa.Array,
        corpus_stats: CorpusStats,
        vocabulary: pa.Array,
        width: int,
    ):
        terms = tokenize_terms(texts)
        self._rows = len(texts)
        lengths = np.diff(terms.offsets)
        self._postings, tf = _postings(terms)
        term_ids, row_indices = np.divmod(self._postings, self._rows)
        norms = np.array(
            [
                50 + 50 * n * corpus_stats.documents // max(corpus_stats.terms, 1)
                for n in lengths.tolist()
            ]
        )
        self._impacts = 1000 * MAX_IMPACT * tf // (1000 * tf + 20 * norms[row_indices])

        # Each term is hashed to two coordinates. Both are upper bounds on its impact, so a lookup takes the minimum.
        self._coordinates = _coordinates(terms.distinct, width)
        self._sketches = np.zeros((width, self._rows), np.uint8)
        quantized = (-(-self._impacts // _IMPACT_STEP)).astype(np.uint8)
        for coordinates in self._coordinates:
            np.maximum.at(
                self._sketches.reshape(-1),
                coordinates[term_ids] * self._rows + row_indices,
                quantized,
            )
        self._own_ids = (
            pc.index_in(vocabulary, terms.distinct)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def bounds(self, query: Query) -> np.ndarray:
        """Return an upper bound on each document's score."""
        term_ids, weights = self._occurring(query)
        return (
            weights
            @ self._sketches[self._coordinates[:, term_ids]].min(axis=0)
            * _IMPACT_STEP
        )

    def scores(self, query: Query, row_indices: np.ndarray) -> np.ndarray:
        """Return the exact scores of the documents at ``row_indices``."""
        term_ids, weights = self._occurring(query)
        posting_keys = term_ids[:, None] * self._rows + row_indices
        positions = np.searchsorted(self._postings, posting_keys, side="right") - 1
        return weights @ np.where(
            self._postings[positions] == posting_keys, self._impacts[positions], 0
        )

    def _occurring(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        term_ids = self._own_ids[query.terms]
        return term_ids[term_ids >= 0], query.weights[term_ids >= 0]


class TopKAccumulator:
    """Tracks a query's top ``k`` documents within one task, as rows of ``(score, has_id, doc_id)``."""

    # Long queries are processed in chunks of this many terms to limit the size of the term-document matrices.
    PIECE_TERMS = 1024

    def __init__(self, query: Query, k: int):
        starts = range(0, max(len(query.terms), 1), self.PIECE_TERMS)
        self._pieces = [
            Query(*(column[start : start + self.PIECE_TERMS] for column in query))
            for start in starts
        ]
        self._k = k
        self.best = np.empty((0, 3), np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. A document with exactly this score may win the tie-break."""
        return self.best[-1, 0] if len(self.best) == self._k else 1

    def challenge(self, sketched: SketchedTexts, doc_keys: np.ndarray) -> int:
        """Update the top k from these documents, highest upper bound first, and return how many were scored."""
        bounds = sum(map(sketched.bounds, self._pieces))
        candidates = np.flatnonzero(bounds >= self.threshold)
        candidates = candidates[np.argsort(-bounds[candidates])]
        n_scored = 0
        while (
            n_scored < len(candidates)
            and bounds[candidates[n_scored]] >= self.threshold
        ):
            row_indices = candidates[n_scored : 2 * n_scored + self._k]
            scores = sum(sketched.scores(chunk, row_indices) for chunk in self._pieces)
            merged = np.vstack(
                [
                    self.best,
                    np.column_stack([scores, doc_keys[row_indices]])[
                        scores >= self.threshold
                    ],
                ]
            )
            self.best = merged[
                np.lexsort((merged[:, 2], merged[:, 1], -merged[:, 0]))[: self._k]
            ]
            n_scored += len(row_indices)
        return n_scored


def _search_block(
    texts: DataFrame, block: pa.Table, k: int, sizing: SearchSizing
) -> DataFrame:
    query_tokens = tokenize_terms(block["text"].combine_chunks())
    vocabulary = query_tokens.distinct
    corpus_stats, weights = _compute_corpus_stats(texts, vocabulary)
    terms_per_query = (
        np.unique(query_tokens.ids[start:stop])
        for start, stop in pairwise(query_tokens.offsets)
    )
    queries = [Query(terms, weights[terms]) for terms in terms_per_query]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators = [TopKAccumulator(query, k) for query in queries]
        for batch in slice_batches(batches):
            for start in range(0, len(batch), sizing.sketched_rows):
                doc_ids, doc_texts = batch.slice(start, sizing.sketched_rows).columns
                sketched = SketchedTexts(
                    doc_texts, corpus_stats, vocabulary, sizing.sketch_width
                )
                doc_keys = np.column_stack(
                    [doc_ids.is_valid().cast(pa.int64()), doc_ids.fill_null(0)]
                )
                for accumulator in accumulators:
                    accumulator.challenge(sketched, doc_keys)
        for query_index, accumulator in enumerate(accumulators):
            scores, has_id, doc_ids = accumulator.best.T
            columns = [
                np.full(len(doc_ids), query_index),
                pa.array(doc_ids, mask=has_id == 0),
                scores,
            ]
            yield pa.record_batch(columns, ["number", "doc_id", "score"])

    partition_hits = texts.mapInArrow(
        search_partition, "number long, doc_id long, score long"
    )
    # Merge in two stages so that no single task receives a query's top k from every task of a large scan.
    group_hits = _rank_top_k(
        partition_hits.withColumn("region", spark_partition_id() % _NUM_MERGE_GROUPS),
        k,
        "number",
        "region",
    )
    query_keys = create_local_df(
        texts.sparkSession,
        enumerate(block["query"].to_pylist()),
        "number long, query binary",
    )
    return (
        _rank_top_k(group_hits, k, "number")
        .join(broadcast(query_keys), "number")
        .select("query", "rank", "doc_id", "score")
    )


def _compute_corpus_stats(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[CorpusStats, np.ndarray]:
    """Compute the corpus size and the IDF weight of each vocabulary term in a single scan."""
    n_counters = len(vocabulary) + len(CorpusStats._fields)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_counters, np.int64)
        for batch in slice_batches(batches):
            terms = tokenize_terms(batch["text"])
            doc_freqs = np.bincount(
                _postings(terms)[0] // len(batch), minlength=len(terms.distinct) + 1
            )
            local_ids = (
                pc.index_in(vocabulary, terms.distinct)
                .fill_null(len(terms.distinct))
                .to_numpy()
            )
            totals += np.append(
                [np.count_nonzero(np.diff(terms.offsets)), len(terms.ids)],
                doc_freqs[local_ids],
            )
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["cell", "count"]
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "cell long, count long"
    )
    counter_ids, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    totals = np.zeros(n_counters, np.int64)
    totals[counter_ids.to_numpy()] = counts.to_numpy()
    n_docs, n_terms, *frequencies = totals.tolist()
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for doc_freq in frequencies
    ]
    return CorpusStats(n_docs, n_terms), np.array(weights, np.int64)


def _postings(terms: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted postings, encoded as ``term_id * n_texts + text_index``, and their term frequencies."""
    lengths = np.diff(terms.offsets)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    return np.unique(
        terms.ids.astype(np.int64) * len(lengths) + text_indices, return_counts=True
    )


def _coordinates(terms: pa.Array, width: int) -> np.ndarray:
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
    )
    return hashes.view(np.uint32).reshape(-1, 2).T.astype(np.int64) % width


def _rank_top_k(hits: DataFrame, k: int, *group_cols: str) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("score"), asc_nulls_first("doc_id")
    )
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
