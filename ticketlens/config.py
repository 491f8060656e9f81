"""Session settings sized for the input, for running these jobs on a cluster.

The jobs are declarative, so most of their scaling comes from adaptive execution: it
coalesces small shuffle partitions, splits skewed ones in joins, and switches a join to
a broadcast when runtime statistics show one side is small. These settings give it a
sensible starting point for a given input size.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int, partition_bytes: int = 256 * MB,
                 broadcast_bytes: int = 64 * MB) -> dict[str, str]:
    """Spark settings for jobs that read about ``input_bytes`` of Parquet on ``total_cores``.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at least two
    per core) and are coalesced at run time; scan splits are ``partition_bytes``; tables
    below ``broadcast_bytes`` at run time are broadcast, larger ones shuffle-joined; state
    of the export streams lives in RocksDB on local disk, checkpointed with each batch.
    """
    shuffle_partitions = max(2 * total_cores, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
