"""Where jobs keep what they write: the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system (HDFS, object store), so
    that written tables and checkpoints survive the loss of any executor. A folder set only
    through ``SparkContext.setCheckpointDir`` is used too: Spark appends an id of its own
    for each application, so the folder above it is taken, which later sessions share.
    Without either, an error says what to set.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/").rpartition("/")[0]
    raise RuntimeError("no shared folder: build the session with spark.checkpoint.dir, or call "
                       "SparkContext.setCheckpointDir, naming a folder that all executors share")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back, which cuts its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder, for one run's output."""
    return "/".join([shared_dir(spark), "ticketlens", *parts, uuid.uuid4().hex])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def input_signature(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times), taken by Spark without reading them.

    Kept results are keyed by it, so a changed input is never answered from a stale one.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    of_file = [F.xxhash64(F.lit(seed), "path", "length", "modificationTime") for seed in (1, 2)]
    n, first, second = files.select(*[h.alias(f"h{i}") for i, h in enumerate(of_file)]).agg(F.count("*"), F.bit_xor("h0"), F.bit_xor("h1")).first()
    return f"{n:x}-{(first or 0) % (1 << 64):016x}{(second or 0) % (1 << 64):016x}"


# Bumped whenever the layout of saved results changes, so older saved results are not reused.
RESULT_FORMAT = "4"


def find_kept(spark: SparkSession, name: str, source: str) -> tuple[str | None, str]:
    """The folder of a complete result ``name`` of the files under ``source``, if any, and a new one for another.

    A result is complete once it has its ``_SUCCESS`` marker, so what a run leaves when it dies half way is not read.
    """
    home = "/".join([shared_dir(spark), "ticketlens", "results", name, f"{RESULT_FORMAT}-{input_signature(spark, source)}"])
    pattern, fs = _hadoop_path(spark, f"{home}/*/_SUCCESS")
    done = fs.globStatus(pattern)  # one for each run that began before another had ended
    return done[0].getPath().getParent().toString() if done else None, f"{home}/{uuid.uuid4().hex}"


def kept(spark: SparkSession, name: str, source: str, write: Callable[[str], None]) -> str:
    """The folder of result ``name`` of the files under ``source``, which ``write`` fills if no earlier run has."""
    done, new = find_kept(spark, name, source)
    if done:
        return done
    write(new)
    return new
