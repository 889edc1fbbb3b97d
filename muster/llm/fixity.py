"""Auditing replicas of a web archive with Merkle trees.

The leaves are records. The levels above are increasingly wide byte ranges, files, buckets of files by name hash
(``SHELVES``), and the root. Each digest covers its children's names and digests in order, so equal digests imply equal
subtrees and an audit only descends into branches that differ. Ranges are split at fixed offsets rather than by record
count, so a corrupt record boundary affects only its own branch.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    last,
    lit,
    lower,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.llm.tables import stored
from muster.llm.warc import Record, records
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.small import broadcast_if_small
from muster.parallel import map_concurrently
from muster.sources.paths import arrow_uri, qualify_path

# Range width at each level. A task hashes one of the widest ranges at a time, so large files are split.
RANGE_BYTES = (1 << 16, 1 << 20, 1 << 24)
SHELVES = 4096

_NODE_SCHEMA = (
    "split long, entry long, level int, file string, parent_file string, parent_start long, "
    "start long, length long, digest binary, record_id string, target_uri string"
)


def build_fixity_tree(
    spark: SparkSession, folder: str, ranges: tuple[int, ...] = RANGE_BYTES
) -> DataFrame:
    """Build the Merkle tree of all ``.warc`` and ``.warc.gz`` files under ``folder``, which can be saved as a manifest.

    Each row is a node, identified by its ``level`` (0 for records), ``file`` (relative to the folder) and ``start``
    offset. Each width in ``ranges`` must divide the next. Executors open the files with ``pyarrow.fs``.

    All bytes are hashed regardless of content: a record of any length is one leaf, and duplicate records get a leaf
    each. Empty files are treated as absent, and a folder without archive files produces no nodes.
    """
    if any(wider % narrower for narrower, wider in pairwise(ranges)):
        raise ValueError("each range width must divide the next")
    lower_nodes = _hash_ranges(_list_archive_files(spark, folder), ranges)
    no_file, zero = lit(""), lit(0).cast("long")
    files = _build_parent_level(
        lower_nodes.where(col("level") == len(ranges)),
        no_file,
        pmod(xxhash64("file"), lit(SHELVES)),
    )
    buckets = _build_parent_level(files, no_file, zero)
    return union_by_name(
        lower_nodes,
        stored(
            union_by_name(files, buckets, _build_parent_level(buckets, no_file, zero)),
            "roots",
        ),
    )


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Report the records that differ between ``original`` and ``replica``.

    Both trees must come from :func:`build_fixity_tree` with the same ranges. Extra columns are ignored.

    Returns one row per ``file`` and ``offset``, with the ``record_id`` and ``target_uri`` where known, the length and
    SHA-256 on each side, and a ``finding``: ``altered``, ``missing``, ``moved`` (intact at offset ``moved_to``) or
    ``unexpected`` (only in the replica). A record whose end is corrupt extends to the next verified record start,
    which may belong to a record embedded in its payload. Identical trees, including empty ones, produce no rows.
    """
    leaves = stored(_find_differing_leaves(original, replica), "differences")
    expected = col("expected")
    found = col("found")

    def get_first_offsets(side: Column, name: str) -> DataFrame:
        present = leaves.where(side.isNotNull())
        return present.groupBy("file", side.digest.alias("digest")).agg(
            F.min("start").alias(name)
        )

    unmatched = leaves.where(expected.isNotNull()).withColumn("digest", expected.digest)
    replica_only = leaves.where(expected.isNull()).withColumn("digest", found.digest)
    findings = union_by_name(
        lookup_join(
            unmatched, get_first_offsets(found, "moved_to"), ["file", "digest"]
        ),
        lookup_join(
            replica_only,
            get_first_offsets(expected, "moved_from"),
            ["file", "digest"],
            "left_anti",
        ),
    )
    finding = (
        when(expected.isNull(), "unexpected")
        .when(col("moved_to").isNotNull(), "moved")
        .when(found.isNull(), "missing")
        .otherwise("altered")
    )
    return findings.select(
        "file",
        col("start").alias("offset"),
        finding.alias("finding"),
        *(
            coalesce(expected, found)[name].alias(name)
            for name in ("record_id", "target_uri")
        ),
        "moved_to",
        expected["length"].alias("expected_length"),
        found["length"].alias("found_length"),
        lower(F.hex(expected.digest)).alias("expected_sha256"),
        lower(F.hex(found.digest)).alias("found_sha256"),
    )


def audit_folders(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Run :func:`audit` on the archive files under two folders."""
    return audit(
        *map_concurrently(
            spark, lambda folder: build_fixity_tree(spark, folder), [original, replica]
        )
    )


def _find_differing_leaves(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare the trees top-down, descending only into nodes whose digests differ."""
    position_cols = ["level", "file", "start", "parent_file", "parent_start"]
    content = struct("digest", "length", "record_id", "target_uri")
    nodes = union_by_name(
        original.select(*position_cols, content.alias("expected")),
        replica.select(*position_cols, content.alias("found")),
    )

    def find_mismatches(level_nodes: DataFrame) -> DataFrame:
        paired = level_nodes.groupBy("file", "start").agg(
            *(F.max(side).alias(side) for side in ("expected", "found"))
        )
        return paired.where("expected.digest IS DISTINCT FROM found.digest")

    root_level = nodes.agg(zeroifnull(F.max("level"))).first()[0]
    mismatches = find_mismatches(nodes.where(col("level") == root_level))
    for level in reversed(range(root_level)):
        parents = broadcast_if_small(
            mismatches.selectExpr("file AS parent_file", "start AS parent_start")
        )
        mismatches = find_mismatches(
            nodes.where(col("level") == level).join(
                parents, parents.columns, "left_semi"
            )
        )
    return mismatches


def _list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``uri``, relative path and ``length`` of each archive file without reading its content."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    relative_path = substr(
        "path", lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    )
    return files.select(
        arrow_uri("_metadata.file_path").alias("uri"),
        relative_path.alias("file"),
        "length",
    )


def _hash_ranges(files: DataFrame, ranges: tuple[int, ...]) -> DataFrame:
    """Build the nodes from the records up to the widest ranges, each of which is a ``split`` hashed by one task.

    A task that starts mid-file has to guess its ``entry``, the offset of its first record. Each guess is validated
    against the end of the preceding splits, and a split that started inside a payload is rehashed from that end.
    """
    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))
    split_bytes = ranges[-1]
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                if nodes := list(_hash_range_nodes(**split, ranges=ranges)):
                    yield pa.record_batch(list(zip(*nodes, strict=True)), schema=schema)

    def hash_splits(selected_splits: DataFrame) -> DataFrame:
        repartitioned = selected_splits.select("uri", *key_cols, "entry").repartition(
            n_partitions, *key_cols
        )
        return repartitioned.mapInArrow(hash_partition, _NODE_SCHEMA)

    key_cols = ["file", "split"]
    offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = files.withColumn("split", explode(offsets))
    nodes = stored(
        hash_splits(splits.withColumn("entry", when(col("split") == 0, col("split")))),
        "ranges",
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    while True:
        spans = nodes.where(col("level") == len(ranges)).selectExpr(
            *key_cols, "entry AS guess", "entry + length AS end"
        )
        with_entry = splits.join(spans, key_cols, "left").withColumn(
            "entry", last("end", ignorenulls=True).over(preceding)
        )
        expected_entry = (
            f"if(entry < least(split + {split_bytes}, length), entry, NULL)"
        )
        misaligned = with_entry.where(
            f"entry >= split AND guess IS DISTINCT FROM {expected_entry}"
        )
        if misaligned.isEmpty():
            return nodes.drop("split", "entry")
        nodes = stored(
            union_by_name(
                lookup_join(nodes, misaligned.select(key_cols), key_cols, "left_anti"),
                hash_splits(misaligned),
            ),
            "ranges",
        )


def _hash_range_nodes(
    uri: str, file: str, split: int, entry: int | None, ranges: tuple[int, ...]
) -> Iterator[tuple]:
    """Yield the nodes for the records that start in one split of a file, and for their ancestor ranges."""
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as stream:
        nodes = list(
            records(stream, split, split + ranges[-1], file.endswith(".gz"), entry)
        )

    entry = nodes[0].start if nodes else None
    for level, width in enumerate(ranges):
        parents = []
        for parent_start, siblings in groupby(
            nodes, lambda node, width=width: node.start - node.start % width
        ):
            children = list(siblings)
            yield from (
                (split, entry, level, file, file, parent_start, *child)
                for child in children
            )
            digest = hashlib.sha256(
                b"".join(
                    child.start.to_bytes(8, "big") + child.digest for child in children
                )
            )
            parents.append(
                Record(
                    parent_start,
                    sum(child.length for child in children),
                    digest.digest(),
                    None,
                    None,
                )
            )
        nodes = parents
    yield from ((split, entry, len(ranges), file, file, 0, *node) for node in nodes)


def _build_parent_level(
    nodes: DataFrame, parent_file: Column, parent_start: Column
) -> DataFrame:
    """Aggregate ``nodes`` into the next level, whose own parents are given by ``parent_file`` and ``parent_start``."""
    children = sort_array(collect_list(struct("file", "start", "digest")))
    return (
        nodes.groupBy(
            *map(
                expr,
                ["level + 1 AS level", "parent_file AS file", "parent_start AS start"],
            )
        )
        .agg(
            F.sum("length").alias("length"),
            unhex(sha2(to_json(children), 256)).alias("digest"),
        )
        .withColumns({"parent_file": parent_file, "parent_start": parent_start})
    )
