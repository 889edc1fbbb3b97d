"""Training and scoring for a class-based bigram language model.

Based on Brown, Della Pietra, deSouza, Lai and Mercer, "Class-based n-gram models of natural language" (1992):
``P(word | previous) = P(class | previous class) * P(word | class)``.

A text is tokenized into ASCII-lowercased words followed by an end token. Every word in the corpus is counted and has
its own emission probability. Each frequent word is a clustering unit. Rare words have too little context to be
clustered individually, so they are pooled into one unit per suffix, which also gives unseen words a class. Rare
suffixes share a single fallback unit.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    desc,
    explode,
    floor,
    least,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    right,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from muster.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from muster.llm.exchange import MAX_UNITS, Classes, Shards, cluster
from muster.llm.tables import stored
from muster.llm.tallies import PACKED_SCHEMA
from muster.llm.words import whole_text
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.numbering import number_rows
from muster.operators.small import create_local_df

# These uppercase markers cannot collide with ASCII-lowercased words.
END, OTHER, ENDING = "END", "OTHER", "ENDING "
SMOOTHING_COUNT = 0.1
SUFFIX_LENGTH = 2
# Longer words are replaced by their digest and suffix, which bounds the size of each task's lookup tables.
MAX_WORD_BYTES = 64

# Slices are fairly large because each one rehashes the lookup table and emits a packed row per shard.
_SLICE_BYTES = 6 << 20
_RESERVED_UNITS = [END, OTHER]
_LOOKUP_RESULT_SCHEMA = "array<struct<name: string, value: bigint>>"


@dataclass(frozen=True)
class Training:
    """Training settings. A word or suffix with ``min_count`` tokens is a unit, regardless of length or corpus size.

    The driver and tasks keep at most ``max_listed`` of the most frequent words' counts in memory, and as many unit
    classes. The remaining (unlisted) entries stay in tables and are joined. This limit affects cost, never the scores.
    Clustering uses one shard per ``shard_tokens`` tokens.
    """

    n_classes: int = 64
    sweeps: int = 3
    min_count: int = 20
    max_listed: int = 400_000
    shard_tokens: int = 1_000_000


@dataclass(frozen=True)
class LookupTable:
    """A mapping from ``names`` to numeric ``values``, small enough to fit in every task's memory."""

    names: pa.Array
    values: np.ndarray

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``names``, or ``len(names)`` if it is missing."""
        return pc.index_in(words, self.names).fill_null(len(self.names)).to_numpy()

    def of_units(
        self, words: pa.Array, indices: np.ndarray, joined_units: pa.ListArray
    ) -> np.ndarray:
        """Look up the value of each word's unit in this table of units and the batch's ``joined_units``."""
        is_unlisted = indices >= len(self.names)
        is_suffix = pc.starts_with(self.names, ENDING)
        unlisted_words, (joined_names, joined_values) = (
            words.filter(is_unlisted),
            joined_units.flatten().flatten(),
        )
        names = pa.concat_arrays([joined_names, self.names.filter(is_suffix)])
        values = np.concatenate(
            [
                joined_values,
                self.values[is_suffix],
                [self.values[_RESERVED_UNITS.index(OTHER)]],
            ]
        )
        fallback_indices = pc.coalesce(
            pc.index_in(unlisted_words, names),
            pc.index_in(_extract_suffixes(unlisted_words), names),
        ).fill_null(len(names))
        unit_values = self.values.take(indices, mode="clip")
        unit_values[is_unlisted] = values[fallback_indices.to_numpy()]
        return unit_values


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` has every ``word`` and its ``count``, and ``counts`` holds the most frequent.

    ``classes`` holds the classes of the most frequent units, and ``unlisted_classes`` has the ``name`` and ``value`` of
    any remaining units. ``class_words`` is the number of words per class.
    """

    vocabulary: DataFrame
    counts: LookupTable
    classes: LookupTable
    unlisted_classes: DataFrame | None
    class_bigrams: np.ndarray
    class_words: np.ndarray

    def log_transitions(self) -> np.ndarray:
        """Return ``log10 P(class | previous class)``, smoothed towards the class unigram distribution."""
        class_counts = self.class_bigrams.sum(axis=1)
        prior = len(class_counts) * (class_counts + 1) / (class_counts + 1).sum()
        return np.log10(
            (self.class_bigrams + prior) / (class_counts[:, None] + len(class_counts))
        )

    def log_class_masses(self) -> np.ndarray:
        """Return each class's log10 emission normalizer. All but the end class reserve mass for an unseen word."""
        n_outcomes = np.append(1, self.class_words[1:] + 1)
        return np.log10(self.class_bigrams.sum(axis=1) + SMOOTHING_COUNT * n_outcomes)

    def unit_classes(self) -> DataFrame:
        """Return every unit's ``class``. Its ``name`` is a word, :data:`ENDING` plus a suffix, or :data:`OTHER`."""
        listed_table = pa.table(
            {"name": self.classes.names, "value": self.classes.values}
        )
        unlisted_dfs = [] if self.unlisted_classes is None else [self.unlisted_classes]
        return union_by_name(
            self.vocabulary.sparkSession.createDataFrame(listed_table), *unlisted_dfs
        ).toDF("name", "class")


def train(docs: DataFrame, config: Training = Training()) -> ClassModel:
    """Fit a model to the full ``text`` of every row. Null text is treated as empty, and duplicate rows all count.

    Empty input produces a model with no known words that still gives finite scores. Other columns are ignored.
    """
    texts_df = docs.select(whole_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    vocabulary_df = stored(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
    )

    units_df = _build_units(vocabulary_df, config)
    n_units, n_tokens = units_df.agg(F.count("*"), F.sum("count")).first()
    if n_units > MAX_UNITS:
        raise ValueError(f"more than {MAX_UNITS} words have min_count tokens")
    is_listed = col("unit") < max(config.max_listed, len(_RESERVED_UNITS))
    listed_units = units_df.where(is_listed).toArrow().sort_by("unit")
    names = listed_units["name"].combine_chunks()
    unlisted_df = units_df.where(~is_listed) if n_units > len(listed_units) else None

    shards = Shards.sized(
        n_tokens, listed_units["count"].to_numpy(), config.shard_tokens
    )
    bigrams_df = _count_unit_bigrams(
        texts_df,
        LookupTable(names, listed_units["unit"].to_numpy()),
        unlisted_df,
        shards,
    )
    initial_classes = Classes(
        listed_units["class"].to_numpy(),
        None if unlisted_df is None else unlisted_df.select("unit", "class"),
    )
    classes, class_bigrams = cluster(
        bigrams_df, shards, initial_classes, config.n_classes, config.sweeps
    )

    words_per_class = np.bincount(
        classes.held, listed_units["words"].to_numpy(), config.n_classes
    )
    if unlisted_df is not None:
        unlisted_df = unlisted_df.drop("class").join(classes.rest, "unit")
        for word_class, n_words in unlisted_df.groupBy("class").sum("words").collect():
            words_per_class[word_class] += n_words
        unlisted_df = stored(
            unlisted_df.selectExpr("name", "class AS value"), "unlisted-classes"
        )
    counts = _get_top_word_counts(vocabulary_df, config.max_listed)
    return ClassModel(
        vocabulary_df,
        counts,
        LookupTable(names, classes.held),
        unlisted_df,
        class_bigrams,
        words_per_class,
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and three scores for its full text.

    ``score`` is the text's log10 probability and ``perplexity`` its per-token perplexity. ``base_score`` is its log10
    probability under a unigram baseline with the same smoothing. Null or empty text is scored as just the end token.
    Duplicate rows are preserved, ids may be null, empty input gives empty output, and other columns are ignored.
    """
    partial_scores_df = _score_listed_words(
        docs.select(col("doc_id").cast("long"), whole_text().alias("text")), model
    )
    partial_scores_df = stored(
        partial_scores_df.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )

    # Unlisted words were scored as unseen. Correct the scores of those found in the full vocabulary.
    unlisted_df = partial_scores_df.select("row", explode("unlisted").alias("word"))
    matches_by_row = lookup_join(
        unlisted_df, model.vocabulary, ["word"], "inner"
    ).groupBy("row")
    corrections_df = matches_by_row.agg(
        F.count("*").alias("found"),
        F.sum(log10(1 + col("count") / SMOOTHING_COUNT)).alias("credit"),
    )

    n_train_tokens = int(model.class_bigrams.sum())
    log_normalizer = float(
        np.log10(n_train_tokens + SMOOTHING_COUNT * (model.class_words.sum() + 1))
    )
    log_counts = col("log_counts") + zeroifnull("credit")
    log_probability = log_counts + col("log_classes")
    return partial_scores_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + zeroifnull("found")).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_normalizer).alias("base_score"),
        log_probability.alias("score"),
        F.pow(10.0, -log_probability / col("n_tokens")).alias("perplexity"),
    )


def unit_name(word: str) -> str:
    """Return the model's key for a lowercased word: the word itself, or its digest and suffix if it is too long."""
    if len(word.encode()) <= MAX_WORD_BYTES:
        return word
    return f"DIGEST {hashlib.sha256(word.encode()).hexdigest()[:32]} {word[-SUFFIX_LENGTH:]}"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    tokens = split_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), END, " ")
    )
    is_long = pc.greater(pc.binary_length(tokens.distinct), MAX_WORD_BYTES)
    names = pa.array(
        map(unit_name, tokens.distinct.filter(is_long).to_pylist()), pa.string()
    )
    return tokens._replace(
        distinct=pc.replace_with_mask(tokens.distinct, is_long, names)
    )


def _extract_suffixes(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        ENDING, pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH), ""
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            [tokens.distinct, np.bincount(tokens.ids)], ["word", "count"]
        )


def _build_units(vocabulary_df: DataFrame, config: Training) -> DataFrame:
    """Build one row per ``unit`` with its ``name``, token ``count``, number of ``words`` and initial ``class``."""
    name, unit = col("name"), col("unit")
    name_if_frequent = when((col("count") >= config.min_count) | (name == END), name)
    sum_aggs = [F.sum(column).alias(column) for column in ("count", "words")]
    words_df = vocabulary_df.selectExpr("word AS name", "count", "1L AS words")
    by_word_or_suffix = words_df.groupBy(
        name_if_frequent.otherwise(concat(lit(ENDING), right(name, lit(SUFFIX_LENGTH))))
    )
    reserved_df = create_local_df(
        vocabulary_df.sparkSession,
        [(reserved, 0, 0) for reserved in _RESERVED_UNITS],
        words_df.schema,
    )
    unit_counts_df = (
        reserved_df.union(by_word_or_suffix.agg(*sum_aggs))
        .groupBy(name_if_frequent.otherwise(OTHER).alias("name"))
        .agg(*sum_aggs)
    )

    sort_order = [
        *(name != reserved for reserved in _RESERVED_UNITS),
        desc("count"),
        name,
    ]
    numbered_df = number_rows(
        stored(unit_counts_df, "unit-counts"), sort_order, name="unit"
    ).withColumn("unit", unit - 1)
    return stored(
        numbered_df.withColumn(
            "class", least(unit, 1 + (unit - 1) % (config.n_classes - 1))
        ),
        "units",
    )


def _get_top_word_counts(vocabulary_df: DataFrame, max_words: int) -> LookupTable:
    """Collect the counts of the most frequent words, using a histogram to bound the result size beforehand."""
    count = col("count")
    bins = (
        vocabulary_df.groupBy(floor(8 * log2(count)))
        .agg(F.min(count), F.count("*"))
        .collect()
    )
    is_listed, cumulative_words = lit(False), 0
    for _, min_count, n_words in sorted(bins, reverse=True):
        if (cumulative_words := cumulative_words + n_words) <= max_words:
            is_listed = count >= min_count
    top_words = vocabulary_df.where(is_listed).toArrow()
    return LookupTable(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy()
    )


def _with_unlisted_units(
    texts_df: DataFrame, listed_names: pa.Array, unlisted_df: DataFrame | None
) -> DataFrame:
    """Add ``found``: the ``name`` and ``value`` of the unlisted units matching the text's words or their suffixes."""
    if unlisted_df is None:
        return texts_df.withColumn("found", lit(None).cast(_LOOKUP_RESULT_SCHEMA))

    def extract_lookup_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            is_unresolved = True
            row_word_keys = (
                np.repeat(np.arange(len(batch)), np.diff(tokens.offsets))
                * len(tokens.distinct)
                + tokens.ids
            )
            for names in (tokens.distinct, _extract_suffixes(tokens.distinct)):
                is_unresolved = is_unresolved & ~pc.is_in(names, listed_names).to_numpy(
                    zero_copy_only=False
                )
                row_indices, word_ids = np.divmod(
                    np.unique(row_word_keys[is_unresolved[tokens.ids]]), len(names)
                )
                yield pa.record_batch(
                    [batch["text_hash"].take(row_indices), names.take(word_ids)],
                    ["text_hash", "name"],
                )

    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    lookup_keys_df = hashed_df.select("text_hash", "text").mapInArrow(
        extract_lookup_keys, "text_hash long, name string"
    )
    matches_by_text = lookup_join(
        lookup_keys_df, unlisted_df, ["name"], "inner"
    ).groupBy("text_hash")
    return lookup_join(
        hashed_df,
        matches_by_text.agg(collect_set(struct("name", "value")).alias("found")),
        ["text_hash"],
    )


def _count_unit_bigrams(
    texts_df: DataFrame,
    unit_lookup: LookupTable,
    unlisted_df: DataFrame | None,
    shards: Shards,
) -> DataFrame:
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            units = unit_lookup.of_units(
                tokens.distinct, unit_lookup.places(tokens.distinct), batch["found"]
            )[tokens.ids]
            # Every text ends with the end token, so rolling also makes it the predecessor of each text's first token.
            yield from shards.contexts(np.roll(units, 1), units)

    unlisted_ids_df = (
        None if unlisted_df is None else unlisted_df.selectExpr("name", "unit AS value")
    )
    return _with_unlisted_units(
        texts_df, unit_lookup.names, unlisted_ids_df
    ).mapInArrow(count_bigrams, PACKED_SCHEMA)


def _score_listed_words(docs: DataFrame, model: ClassModel) -> DataFrame:
    # Units keep their indices in the combined table, so a single lookup finds both a word's count and its class.
    names = pc.unique(pa.concat_arrays([model.classes.names, model.counts.names]))
    class_lookup = model.classes
    count_lookup = LookupTable(
        names, np.append(model.counts.values, 0)[model.counts.places(names)]
    )
    log_transition_weights = model.log_transitions() - model.log_class_masses()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            indices = count_lookup.places(tokens.distinct)
            classes = class_lookup.of_units(tokens.distinct, indices, batch["found"])
            counts = np.append(count_lookup.values, 0)[indices]
            token_classes = classes[tokens.ids]
            is_unlisted = (counts == 0)[tokens.ids]
            unlisted_offsets = lengths_to_offsets(is_unlisted)[tokens.offsets]
            starts = tokens.offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(tokens.offsets),
                    "n_listed": np.diff(tokens.offsets - unlisted_offsets),
                    "log_counts": np.add.reduceat(
                        np.log10(counts + SMOOTHING_COUNT)[tokens.ids], starts
                    ),
                    "log_classes": np.add.reduceat(
                        log_transition_weights[
                            np.roll(token_classes, 1), token_classes
                        ],
                        starts,
                    ),
                    "unlisted": pa.ListArray.from_arrays(
                        unlisted_offsets, tokens.distinct.take(tokens.ids[is_unlisted])
                    ),
                }
            )

    totals_schema = (
        "n_tokens long, n_listed long, log_counts double, log_classes double"
    )
    enriched_df = _with_unlisted_units(docs, class_lookup.names, model.unlisted_classes)
    return enriched_df.mapInArrow(
        score_batches, f"doc_id long, {totals_schema}, unlisted array<string>"
    )
