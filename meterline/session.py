"""Session helpers: a configured SparkSession, the UTC rule and the shared work folder.

Jobs that store reports or run streams need a folder every executor can reach. On a cluster that is
the folder named by ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``); it is read
from the session, never invented. Only a local-mode session without one gets a private temporary
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger("meterline")


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "meterline", master: str | None = None, shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Adaptive execution stays on so shuffle sizes and skewed partitions are re-planned at run time;
    the session time zone is UTC because trip times are wall-clock values written as UTC.
    ``rocksdb_state=True`` keeps streaming state in RocksDB (off-heap, incremental checkpoints), for
    monitors with millions of keys; set it before a monitor's first start.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Trip times are the city's wall clock stored as UTC instants, and event times carry their own
    offset; every calendar part (hour, weekday, window start) is defined in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        log.info("setting spark.sql.session.timeZone to UTC")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which keyed state with timers needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def announce(logger: logging.Logger, message: str, values: dict) -> None:
    """Tell the user of a job what it counted: through the logger if that shows it, else by printing."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(message, values)
    else:
        print(message % values)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (its checkpoint folder).

    Raises on a cluster session that names none, because a machine-local folder there would lose
    written tables and stream state as soon as an executor or the driver moves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; jobs write reports, "
            "stream state and lineage checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the shared work folder, unique to this call."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/meterline/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
