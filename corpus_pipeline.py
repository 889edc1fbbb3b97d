"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output, and all but the last return :data:`DOCUMENT_COLUMNS`; any other
columns are dropped. Texts are never truncated, any value may be null, and empty input gives empty output. Null and
empty texts are rejected by the first stage, and would pass through the others unchanged. Duplicate rows are processed
identically until the third stage deduplicates them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from muster.llm.bpe import encode_verified, load_vocabulary
from muster.llm.line_spread import remove_cross_site_lines
from muster.llm.mixing import interleave, tempered_mixture
from muster.llm.near_duplicates import drop_near_duplicates
from muster.llm.quality import apply_quality_rules, retains_enough_text
from muster.llm.tables import read_table, stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and remove failing lines from the rest."""
    return _replace_text(apply_quality_rules(docs).where("kept"))


def dedupe_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each only in its first document.

    Documents that lose most of their text, such as mirrors, are dropped here because too little would remain for the
    next stage to detect them as near-duplicates.
    """
    cleaned = remove_cross_site_lines(docs, keep_first=True)
    should_keep = (col("n_removed") == 0) | retains_enough_text(
        col("text"), col("clean_text")
    )
    return _replace_text(cleaned.where(should_keep))


def dedupe_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample blocks so that each source's share of the mix is proportional to the square root of its size."""
    return (
        interleave(docs, tempered_mixture(docs))
        .where("in_mix")
        .select(DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` with a ``lossless`` round-trip flag, ordered by ``position`` in the mix.

    Stored documents retain neither their order nor their position. However, each source's weight equals the number of
    blocks sampled from it, so interleaving again at the observed proportions restores every document's original slot.
    """
    mix = interleave(docs, tempered_mixture(docs, exponent=1)).orderBy("position")
    return mix.withColumn(
        "coded", encode_verified("text", load_vocabulary())
    ).selectExpr(
        "doc_id",
        "position",
        "lang",
        "source",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.*",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared folder and reading it back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs


def _replace_text(docs: DataFrame) -> DataFrame:
    text = col("clean_text")
    return docs.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    ).select(DOCUMENT_COLUMNS)
