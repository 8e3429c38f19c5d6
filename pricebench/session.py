"""Session settings and the shared work folder.

The engine expects UTC session time and adaptive execution. Jobs that write
(exports, published tables, streaming checkpoints) place their files under the
folder the cluster names in ``spark.checkpoint.dir``; ``pricebench.output.dir``
overrides it. Only a local-mode session with neither setting gets a fresh
temporary folder, so a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pricebench", **conf: str) -> SparkSession:
    """A session with the settings the engine relies on (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints of this session."""
    explicit = _conf(spark, "pricebench.output.dir")
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or pricebench.output.dir) to a folder shared by the cluster"
        )
    folder = tempfile.mkdtemp(prefix="pricebench-")
    spark.conf.set("pricebench.output.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the work root for one run of one job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The sub-folder in which a job keeps its progress with ``source`` between runs."""
    return f"{work_root(spark)}/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the work root and reads
    it back: an explicit cut of lineage that survives executor loss."""
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
