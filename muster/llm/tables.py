"""Helpers to read corpus tables, materialize intermediate results and pass a caller's columns through a plan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from muster.session import get_scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, where it survives executor loss.

    Unlike a checkpoint, the table is compressed, has accurate size statistics and supports column pruning.
    """
    path = get_scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``working_cols`` beside it, so names cannot collide."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_columns(df: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by :func:`packed` and add ``new_cols``, replacing columns with the same name."""
    # Add the new columns first: in a single select, a name inside a lambda would resolve to an earlier unpacked column.
    with_new_cols = df.select(
        "row", *(column.alias(name) for name, column in new_cols.items())
    )
    # Select the packed columns by position, since their names may not be unique.
    original_names = {
        f"_{i}": name for i, name in enumerate(df.schema["row"].dataType.names)
    }
    output_names = {}
    for source_name, name in original_names.items():
        if name.lower() not in new_cols:
            output_names[source_name] = name
        elif name in new_cols:
            output_names[name] = name
    output_names |= {name: name for name in new_cols}
    flattened = with_new_cols.select("row.*", *new_cols).toDF(
        *original_names, *new_cols
    )
    return flattened.select(
        *(col(source_name).alias(name) for source_name, name in output_names.items())
    )
