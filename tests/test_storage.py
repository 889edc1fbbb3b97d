"""Tests for stored tables, extracts, raw files and the shared checkpoint directory."""

import csv
import json
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from muster.operators.small import create_local_df
from muster.session import checkpoint, get_checkpoint_dir, tuned
from muster.sources.extracts import ExtractStore
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.paths import arrow_uri
from muster.sources.raw_files import RAW_READERS
from muster.sources.storage import Table
from tests.builders import at, check, make_date, rows, settings

SCHEMA = "as_of_date date, state string, id int"


def test_only_specified_snapshots_are_replaced_or_cleared(spark, warehouse):
    table = warehouse.snapshots("accounts", SCHEMA, scope="state")
    special_char_state = "N/A: ../x"
    seed_rows = [
        (make_date(19), "PA", 1),
        (make_date(20), "PA", 2),
        (make_date(20), "OH", 3),
        (make_date(20), special_char_state, 4),
        (make_date(20), "", 5),
    ]
    table.seed(create_local_df(spark, seed_rows, SCHEMA))
    assert rows(table.read()) == sorted(seed_rows)

    snapshot_keys = [
        (make_date(20), "PA"),
        (make_date(20), special_char_state),
        (make_date(20), ""),
        (make_date(20), "TX"),
        (make_date(21), "PA"),
    ]
    for _ in range(2):
        table.replace_snapshots(
            create_local_df(
                spark, [(make_date(20), "PA", 7), (make_date(20), "PA", 7)], SCHEMA
            ),
            snapshot_keys,
        )
        assert rows(table.read(), "id") == [1, 3, 7, 7]

    table.replace_snapshots(create_local_df(spark, [], SCHEMA), [(make_date(19), "PA")])
    assert rows(table.read(), "id") == [3, 7, 7]


def test_failed_write_leaves_snapshot_unchanged(spark, warehouse):
    table = warehouse.snapshots("accounts", SCHEMA, scope="state")
    table.seed(create_local_df(spark, [(make_date(20), "PA", 1)], SCHEMA))
    failing_df = spark.range(100).select(
        lit(make_date(20)).alias("as_of_date"),
        lit("PA").alias("state"),
        expr("int(100 / (id - 50))").alias("id"),
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_snapshots(failing_df, [(make_date(20), "PA")])
    assert rows(table.read(), "id") == [1]


def test_table_is_seeded_only_once(spark, warehouse):
    table = warehouse.table("accounts", SCHEMA, ["as_of_date"])
    assert rows(table.read()) == []
    for value in (1, 2):
        table.seed(create_local_df(spark, [(make_date(20), "PA", value)], SCHEMA))
    assert rows(table.read(), "id") == [1]


def test_next_run_completes_interrupted_partition_rewrite(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("cells", SCHEMA, ["as_of_date"])

    def replace_groups(*new_rows: tuple) -> None:
        df = create_local_df(spark, new_rows, SCHEMA)
        table.replace_groups(df, df.select("as_of_date", "state").distinct())

    def interrupt_after_partial_write(self: Table) -> None:
        self.replace_partitions(
            create_local_df(spark, [(make_date(20), "PA", 9)], SCHEMA)
        )
        raise KeyboardInterrupt

    replace_groups(
        (make_date(19), "PA", 0), (make_date(20), "PA", 1), (make_date(20), "OH", 2)
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_apply_staged", interrupt_after_partial_write)
        replace_groups((make_date(20), "PA", 9))
    assert rows(table.read(), "id") == [0, 9]

    replace_groups((make_date(20), "PA", 9))
    assert rows(table.read(), "id") == [0, 2, 9]


@pytest.mark.parametrize("name", ["", ".", "../other", "/etc", "a/../..", "a b", "*"])
def test_rejects_path_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.table(name, SCHEMA)


def test_extracts_preserve_order_and_special_characters_across_part_files(
    spark, tmp_path
):
    texts = [
        " padded\t",
        'say "hi", ok',
        "two\nlines",
        "cr\r\nlf\r",
        "#hash",
        "back\\slash\\",
        "",
        None,
        "é😀",
        '""',
    ]
    data = [
        ("big" if n % 4 else "small/one", n, texts[n % len(texts)]) for n in range(400)
    ]
    extracts = ExtractStore(
        spark,
        str(tmp_path),
        "who string",
        "notes",
        {"n": "Number", "text": "Free Text"},
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        extracts.write(
            create_local_df(spark, data, "who string, n int, text string"), [desc("n")]
        )

    def get_expected_rows(partition: str) -> list[list[str]]:
        return [
            [str(n), text or ""] for key, n, text in reversed(data) if key == partition
        ]

    parts = [
        list(csv.reader(part.open(newline="")))
        for part in sorted(tmp_path.glob("who=big/extract=notes/*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == ["Number", "Free Text"] for part in parts)
    assert [row for part in parts for row in part[1:]] == get_expected_rows("big")
    assert rows(extracts.read_numbered()) == [
        (partition, row_no, *row)
        for partition in ("big", "small/one")
        for row_no, row in enumerate(get_expected_rows(partition), start=1)
    ]


def test_raw_files_are_read_as_input_tables(spark, tmp_path):
    run_timestamp = "20261020T100000Z"
    files = {
        f"portal_pulls/feed=users/state=PA/pulled_at={run_timestamp}/1.csv": "id\r\n1\r\n",
        f"portal_pulls/feed=users/state=PA/pulled_at={run_timestamp}/2.error": "timeout",
        "training_pages/as_of_date=2026-10-20/state=PA/17_%2Ftrainings%3Fpage%3D2.html": "<p>\n</p>",
        f"base_records/base_id=007/synced_at={run_timestamp}/table_name=Polling Places/1.jsonl": (
            '{"id": "r1", "createdTime": "2026-10-01T10:00:00.000Z", "fields": {"Turnout": 0.50}}\n'
        ),
        f"board_captures/project_gid=042/captured_at={run_timestamp}/resource_type=task/1.jsonl": json.dumps(
            {"gid": "t1"}
        )
        + "\n\n",
        f"tracker_rows/workbook_id=3/synced_at={run_timestamp}/tab=Plan (General)/sheet.csv": ',\nOhio,"a\nb"\n',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content, newline="")
    inputs = Inputs(spark, str(tmp_path))

    for table in RAW_READERS:
        assert (
            getattr(inputs, table).schema.simpleString()
            == StructType.fromDDL(SCHEMAS[table]).simpleString()
        )
    assert rows(inputs.portal_pulls, "pulled_at", "error", "body") == [
        (at(20), None, "id\r\n1\r\n"),
        (at(20), "timeout", None),
    ]
    assert rows(inputs.training_pages) == [
        (17, make_date(20), "PA", "/trainings?page=2", "<p>\n</p>")
    ]
    assert rows(inputs.base_records) == [
        (
            make_date(20),
            at(20),
            "007",
            "Polling Places",
            "r1",
            at(1),
            '{"Turnout": 0.50}',
        )
    ]
    assert rows(inputs.board_captures) == [
        (make_date(20), at(20), "042", "task", "t1", '{"gid": "t1"}')
    ]
    assert rows(inputs.tracker_rows, "tab", "row_no", "cells") == [
        ("Plan (General)", 1, ["", ""]),
        ("Plan (General)", 2, ["Ohio", "a\nb"]),
    ]


def test_arrow_uri_converts_hadoop_s3_schemes(spark):
    check(
        spark,
        arrow_uri,
        {
            "s3a://b/k": "s3://b/k",
            "s3n://b/k": "s3://b/k",
            "hdfs:///s3a:": "hdfs:///s3a:",
        },
    )


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_checkpoint_directory_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_tuning_is_temporary_and_does_not_override_user_config(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with tuned(spark, key, 5):
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: 7}), tuned(spark, key, 5):
        assert spark.conf.get(key) == "7"


def test_tuning_applies_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with tuned(spark, key, 5):
            stack.enter_context(tuned(spark, key, 5))
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
