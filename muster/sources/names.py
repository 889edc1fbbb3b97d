"""Register stored tables in the Spark catalog, which an application's sessions share without an external metastore."""

from muster.functions.sql import quote_identifier, quote_literal
from muster.sources.paths import qualify_path
from muster.sources.storage import Warehouse
from muster.sources.versioned import TableVersion


def get_qualified_name(warehouse: Warehouse, name: str) -> str:
    """Return the quoted SQL identifier for ``name``, qualified with the warehouse database."""
    return f"{quote_identifier(warehouse.database)}.{quote_identifier(name)}"


def create_database(warehouse: Warehouse) -> None:
    """Create the warehouse database in the catalog if it does not exist. It holds only metadata."""
    location = quote_literal(qualify_path(warehouse.spark, warehouse.path("catalog")))
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(warehouse.database)} LOCATION {location}"
    )


def register_version_view(
    warehouse: Warehouse, name: str, version: TableVersion, description: str
) -> None:
    """Create or update the view ``name`` to point to the given table version.

    A view is used because each session would cache a table's file listing and schema until explicitly refreshed.
    """
    quoted_path = quote_identifier(qualify_path(warehouse.spark, version.path))
    register_query_view(
        warehouse, name, f"SELECT * FROM parquet.{quoted_path}", description
    )


def register_query_view(
    warehouse: Warehouse, name: str, query: str, description: str
) -> None:
    """Create the view ``name`` from ``query``, or update it atomically. The change is visible to all sessions."""
    spark = warehouse.spark
    view = get_qualified_name(warehouse, name)
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {view} COMMENT {quote_literal(description)} AS {query}")
