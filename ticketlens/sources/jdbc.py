"""Reading fine data from a relational database over JDBC.

Connection details come from the environment (``TICKETS_DB_URL``, ``TICKETS_DB_USER``,
``TICKETS_DB_PASSWORD``, optionally ``TICKETS_DB_DRIVER``), so no credential is written
in code or job arguments. Whole-table reads are split into parallel slices on a numeric
column, one database query per slice; an aggregate query is pushed into the database
so that only its result rows travel.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def connection_options(env: Mapping[str, str] | None = None) -> dict[str, str]:
    """JDBC url, user, password and driver read from the environment."""
    env = os.environ if env is None else env
    options = {"url": env["TICKETS_DB_URL"]}
    if env.get("TICKETS_DB_USER"):
        options["user"] = env["TICKETS_DB_USER"]
    if env.get("TICKETS_DB_PASSWORD"):
        options["password"] = env["TICKETS_DB_PASSWORD"]
    if env.get("TICKETS_DB_DRIVER"):
        options["driver"] = env["TICKETS_DB_DRIVER"]
    return options


def read_jdbc_table(spark: SparkSession, table: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 64,
                    fetch_size: int = 10_000, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table, in ``num_partitions`` parallel range slices of ``partition_column``.

    Without bounds they are measured first with one MIN/MAX query pushed to the database.
    Without a partition column the table is read by a single connection.
    """
    opts = dict(options or connection_options())
    reader = spark.read.format("jdbc").options(**opts).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = read_jdbc_query(spark, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                        f"FROM {table}", opts).collect()[0]
        lower_bound, upper_bound = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
            .option("upperBound", upper_bound + 1).option("numPartitions", num_partitions).load())


def read_jdbc_query(spark: SparkSession, sql: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Run a query inside the database (e.g. counts per queue) and return its result rows."""
    opts = dict(options or connection_options())
    return spark.read.format("jdbc").options(**opts).option("query", sql).load()
