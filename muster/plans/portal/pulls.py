"""Select portal CSV pulls and parse their records.

A *pull* is the set of pages sharing a feed, state and ``pulled_at``. It is *successful* if no page failed.
Partial pulls are never used, because their missing rows would be mistaken for volunteer churn.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    isnull,
    struct,
    unix_micros,
    when,
)

from muster.functions import csv_text
from muster.functions.reading import read_date, read_integer, read_time
from muster.functions.times import utc_date
from muster.operators.small import filter_by_keys

PULL_KEYS = ["feed", "state", "pulled_at"]


@dataclass(frozen=True)
class Feed:
    """A CSV endpoint with its expected columns and parsers for the non-string ones."""

    name: str
    columns: Sequence[str]
    readers: Mapping[str, Callable[[Column], Column]]

    @property
    def id_column(self) -> str:
        return self.columns[0]


USERS_FEED = Feed(
    "users",
    "id email join_date phone_number first_name last_name county zip_code source_code regional_admin "
    "shifted training role".split(),
    {"id": read_integer},
)
CLAIMS_FEED = Feed(
    "shift_volunteers",
    "shift_id inserted_at date start_time end_time timezone locations county first_name last_name "
    "phone_number email role source".split(),
    {
        "shift_id": read_integer,
        "date": read_date,
        "start_time": read_time,
        "end_time": read_time,
    },
)
SHIFTS_FEED = Feed(
    "state_shifts",
    "id date start_time end_time locations_string volunteers filled".split(),
    {
        "id": read_integer,
        "date": read_date,
        "start_time": read_time,
        "end_time": read_time,
        "volunteers": read_integer,
        "filled": read_integer,
    },
)
FEEDS = (USERS_FEED, CLAIMS_FEED, SHIFTS_FEED)


def filter_pages_by_feed(pages: DataFrame, *feeds: Feed) -> DataFrame:
    """Return the pages that belong to the given feeds."""
    return pages.where(col("feed").isin([feed.name for feed in feeds]))


def get_daily_pulls(pages: DataFrame) -> DataFrame:
    """Return the latest successful ``pulled_at`` per feed, state and UTC ``as_of_date``, or null if all failed."""
    return (
        _summarize_pulls(pages)
        .groupBy("feed", "state", utc_date("pulled_at").alias("as_of_date"))
        .agg(_latest_successful_pull_time())
    )


def get_daily_captures(pages: DataFrame) -> DataFrame:
    """Return :func:`get_daily_pulls` for one feed, with capture metadata.

    ``stamp`` is the pull time in epoch microseconds, ``parts`` is its page count, and ``withdrawn`` lists
    the timestamps of that day's failed pulls.
    """
    pulled_at_micros = unix_micros("pulled_at")
    successful_pull = when(
        col("is_good"),
        struct(
            pulled_at_micros.alias("stamp"), col("pages").alias("parts"), "pulled_at"
        ),
    )
    return (
        _summarize_pulls(pages)
        .groupBy("feed", "state", utc_date("pulled_at").alias("as_of_date"))
        .agg(
            F.max(successful_pull).alias("newest"),
            collect_list(when(~col("is_good"), pulled_at_micros)).alias("withdrawn"),
        )
        .select("feed", "state", "as_of_date", "newest.*", "withdrawn")
    )


def get_successful_pulls(pages: DataFrame) -> DataFrame:
    """Return the pulls with no failed pages."""
    return _summarize_pulls(pages).where("is_good")


def get_latest_pulls(pages: DataFrame) -> DataFrame:
    """Return the latest successful ``pulled_at`` for each feed and state that has one."""
    return (
        get_successful_pulls(pages)
        .groupBy("feed", "state")
        .agg(_latest_successful_pull_time())
    )


def filter_pages_by_pull(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the pages that belong to the given pulls."""
    return filter_by_keys(pages, pulls.select(PULL_KEYS).dropna(), prune_on="pulled_at")


def extract_csv_body() -> Column:
    """Return a page's CSV text, or null for a failed page or a JSON "no data" response."""
    return when(isnull("error") & ~col("body").startswith("{"), col("body"))


def parse_csv_records(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per CSV record, with its pull's ``state`` and ``pulled_at`` and ``columns`` as raw strings.

    Each page is parsed using its own header, so reordered and extra columns are tolerated and missing
    columns are null. Pages are parsed independently, without a shuffle.
    """
    return (
        pages.select("state", "pulled_at", extract_csv_body().alias("csv"))
        .withColumn("header", csv_text.parse_header("csv"))
        .withColumn("positions", csv_text.positions("header", columns))
        .select(
            "state",
            "pulled_at",
            "positions",
            explode(csv_text.records("csv")).alias("record"),
        )
        .select(
            "state",
            "pulled_at",
            csv_text.extract_fields(col("record"), "positions").alias("fields"),
        )
        .selectExpr(
            "state",
            "pulled_at",
            *(f"fields[{i}] AS `{name}`" for i, name in enumerate(columns)),
        )
    )


def parse_typed_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's pages into records with its declared types. Unparseable values become null."""
    records = parse_csv_records(pages, feed.columns)
    return records.withColumns(
        {name: parse(col(name)) for name, parse in feed.readers.items()}
    )


def build_snapshot_rows(pages: DataFrame, pulls: DataFrame, feed: Feed) -> DataFrame:
    """Parse the given pulls into snapshot rows, using the UTC pull date as ``as_of_date``."""
    return parse_typed_records(filter_pages_by_pull(pages, pulls), feed).withColumn(
        "as_of_date", utc_date("pulled_at")
    )


def _summarize_pulls(pages: DataFrame) -> DataFrame:
    return pages.groupBy(PULL_KEYS).agg(
        (count("error") == 0).alias("is_good"), count("*").alias("pages")
    )


def _latest_successful_pull_time() -> Column:
    return F.max(when(col("is_good"), col("pulled_at"))).alias("pulled_at")
