"""Reading and writing the fine tables: Parquet, CSV, saved tables and cached results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticketlens.schema import EXTRACT_SCHEMA, TICKETS_SCHEMA
from ticketlens.sources.storage import kept

# Text that stands for NULL in CSV files we write, so that an empty string survives a round trip.
CSV_NULL = "\\N"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def load_tickets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The 36-column fine table with its declared types, from Parquet or a headed CSV."""
    if fmt == "csv":
        return (spark.read.schema(TICKETS_SCHEMA)
                .option("header", True)
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
                .csv(path))
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in TICKETS_SCHEMA.fields])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with column types inferred from the data (one extra pass over the file)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_sample_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's 13-column sample file: UTF-8, comma separated, header row, declared types.

    Zip and fines are integers in this file; a value that is not an integer reads as NULL.
    """
    return (spark.read.schema(EXTRACT_SCHEMA)
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("sep", ",")
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV with no index column; NULL is written as \\N, so '' stays '', and
    leading or trailing blanks are kept (Spark trims them by default when writing)."""
    (df.write.mode(mode).option("header", True).option("nullValue", CSV_NULL)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by :func:`write_csv` with its known schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def load_or_compute(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The result ``name`` of the files under ``source``: as an earlier run saved it, else computed, saved and read back.

    The saved result is a headed CSV.
    """
    result = build()  # plan only, unless it has to be written
    return read_written_csv(spark, kept(spark, name, source, lambda path: write_csv(result, path)), result.schema)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
               name: str | None = None) -> None:
    """CREATE TABLE AS SELECT: write a new Parquet table, failing if it already exists.

    With ``name`` the table is also registered in the session catalog at that location.
    """
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer.option("path", path).saveAsTable(name)
    else:
        writer.save(path)


def write_extract(df: DataFrame, path: str, partition_by: str = "year") -> None:
    """A full columnar snapshot for repeated reporting, partitioned so year filters prune files."""
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
