"""Tests for tables bucketed by person: lookups, data skipping and shuffle avoidance in joins."""

from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import DataFrame

from muster.cli import main
from muster.jobs.person_store import (
    look_up_people,
    register_person_tables,
    get_portal_status,
    store_by_person,
)
from muster.operators.small import MAX_ROWS_CONF_KEY, create_local_df
from muster.sources import person_table
from muster.sources.person_table import PersonTable
from muster.sources.storage import Warehouse
from tests.builders import make_account, make_claim, make_date, rows, settings

NUM_PEOPLE = 60_000
FORCE_LARGE_TABLE_CONF = {
    MAX_ROWS_CONF_KEY: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def people(spark, *emails: str, state: str = "PA") -> DataFrame:
    return create_local_df(
        spark, [(state, email) for email in emails], "state string, email string"
    )


def get_operators_above_scans(df: DataFrame) -> list[list]:
    """Execute the DataFrame and return the physical operators from each person table scan up to the plan root."""

    def iter_scan_paths(node) -> Iterator[list]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec" and "_by_person" in node.nodeName():
            yield [node]
        if node_type == "AdaptiveSparkPlanExec":
            children = [node.executedPlan()]
        elif "QueryStage" in node_type:
            children = [node.plan()]
        else:
            children = map(node.children().apply, range(node.children().size()))
        for child in children:
            yield from ([*path, node] for path in iter_scan_paths(child))

    df.collect()
    return list(iter_scan_paths(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def large(spark) -> PersonTable:
    """Store two days of accounts. A third share a placeholder email, and a tenth of the rest have a null email."""
    email_expr = "CASE WHEN id % 3 = 0 THEN 'none@x.example' WHEN id % 10 > 0 THEN format_string('P%d@x.example', id) END"
    accounts_df = spark.range(NUM_PEOPLE).selectExpr(
        "'PA' AS state", f"{email_expr} AS email", "id"
    )
    table = PersonTable(Warehouse.scratch(spark), "users")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(person_table, "ROW_GROUP_BYTES", 1 << 16)
        patch.setattr(person_table, "LANE_ROWS", 500)
        dates_expr = f"explode(sequence(DATE '{make_date(19)}', DATE '{make_date(20)}')) AS as_of_date"
        table.store(accounts_df.selectExpr(dates_expr, "*"), "email", buckets=4)
    return table


def test_point_lookup_scans_one_row_group_per_day_and_none_for_unknown_person(
    spark, large
):
    def count_scanned_rows(email: str) -> int:
        ((scan, *_),) = get_operators_above_scans(large.rows_of(people(spark, email)))
        return scan.metrics().apply("numOutputRows").value()

    # Parquet omits the Bloom filter when all of a row group's keys are dictionary-encoded.
    select_clause = "SELECT max(num_values), count_if(bloom_filter_offset IS NULL AND encodings NOT LIKE '%DICTIONARY%')"
    from_clause = f"FROM parquet_metadata('{large.path}/*/*.parquet') WHERE path_in_schema = 'person_key'"
    ((max_row_group_rows, num_unfiltered_groups),) = duckdb.sql(
        f"{select_clause} {from_clause}"
    ).fetchall()
    assert (
        num_unfiltered_groups == 0
        and 2
        <= count_scanned_rows("p31234@x.example")
        <= 2 * max_row_group_rows
        < NUM_PEOPLE / 10
    )
    # This email falls within the min/max statistics, so only a Bloom filter can skip its row groups.
    assert count_scanned_rows("p31234@y.example") == 0


def test_bulk_lookup_does_not_shuffle_bucketed_table(spark, large):
    people_df = spark.range(1, NUM_PEOPLE, 30).selectExpr(
        "'PA' AS state", "format_string('p%d@x.example', id) AS email"
    )
    with settings(spark, FORCE_LARGE_TABLE_CONF):
        matched_df = large.rows_of(people_df)
        (path,) = get_operators_above_scans(matched_df)
        assert matched_df.count() == 2 * people_df.count()
    operators = [node.nodeName() for node in path]
    assert "Exchange" not in operators[: operators.index("SortMergeJoin")]


def test_distributes_hot_key_and_null_emails_across_buckets_without_data_loss(
    spark, large
):
    bucket_sizes = rows(
        large.read()
        .selectExpr("pmod(hash(person_key), 4) AS bucket")
        .groupBy("bucket")
        .count(),
        "count",
    )
    assert sum(bucket_sizes) == 2 * NUM_PEOPLE and max(bucket_sizes) < 1.5 * min(
        bucket_sizes
    )
    assert large.rows_of(people(spark, "none@x.example")).count() == 2 * NUM_PEOPLE // 3


@pytest.mark.parametrize(
    "sizes",
    [{}, {**FORCE_LARGE_TABLE_CONF, MAX_ROWS_CONF_KEY: 0}],
    ids=["few people", "many people"],
)
def test_lookup_normalizes_emails_and_store_is_idempotent(
    spark, given, warehouse, sizes
):
    inputs = given(
        user_snapshots=[
            *(
                make_account(19, "Ada@x.example ", id=user_id)
                for user_id in (10, 9, 9, None)
            ),
            make_account(20, None),
            make_account(20, "ada@x.example", "OH"),
        ],
        shift_snapshots=[
            make_claim(17, "ada@x.example", shift_id=2),
            *[make_claim(18, "ADA@x.example", date=make_date(25))] * 2,
        ],
    )
    people_df = people(
        spark, "ada@x.example", "\tAda@X.example", "nobody@x.example", " ", None
    )
    with settings(spark, sizes):
        for _ in range(2):
            assert not store_by_person(inputs, warehouse, buckets=2).failed
        assert rows(look_up_people(warehouse, people_df).drop("state")) == [
            ("ada@x.example", "shifts", make_date(17), 1, ["2"], False),
            ("ada@x.example", "shifts", make_date(18), 2, ["1"], True),
            ("ada@x.example", "users", make_date(19), 4, ["10", "9"], False),
            ("nobody@x.example", None, None, 0, [], False),
        ]
        status_df = get_portal_status(warehouse, people_df)
        assert rows(
            status_df, "email", "ever_in_portal", "shift_count", "upcoming_shift_count"
        ) == [
            ("ada@x.example", True, 1, 1),
            ("nobody@x.example", False, 0, 0),
        ]


def test_incremental_store_adds_new_partitions_and_drops_emptied_ones_for_all_readers(
    spark, given, warehouse, capsys
):
    def store_days(*days: int, **options) -> None:
        accounts = [make_account(day, "ada@x.example", id=700 + day) for day in days]
        store_by_person(
            given(user_snapshots=accounts), warehouse, ["users"], buckets=2, **options
        )

    with pytest.raises(ValueError, match="has not stored any source"):
        look_up_people(warehouse, people(spark, "ada@x.example"))
    store_days(17, 18, 19)
    store_days(18, 20, since=make_date(18))
    assert rows(
        look_up_people(warehouse, people(spark, "ada@x.example")), "as_of_date"
    ) == [make_date(17), make_date(18), make_date(20)]

    register_person_tables(Warehouse(spark, warehouse.root, "elsewhere"))
    assert rows(spark.newSession().table("elsewhere.users_by_person"), "id") == [
        717,
        718,
        720,
    ]
    assert (
        main(
            [
                "look-up",
                "--warehouse",
                warehouse.root,
                "--person",
                "PA",
                "Ada@x.example",
            ],
            spark,
        )
        == 0
    )
    assert "[720]" in capsys.readouterr().out
