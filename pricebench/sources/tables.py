"""Access to the stored tables of a data folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebench.schema import OBSERVATION_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation fact table, projected to the 16 record fields in order."""
    return read_table(spark, data_dir, "observations").select(*OBSERVATION_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table was written there; any other trouble with reading is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _newest_version(spark: SparkSession, path: str):
    log = f"{path}/versions"
    return spark.read.parquet(log).orderBy(F.desc("number")).first() if table_exists(spark, log) else None


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the table that :func:`write_version` keeps under ``path``, if any."""
    newest = _newest_version(spark, path)
    return newest and spark.read.parquet(newest["location"])


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as the next version of the table under ``path`` and returns it as stored.

    Readers see the new version only once it is complete, so ``df`` may read the
    one before it, and a failed run leaves that one in place."""
    spark, newest = df.sparkSession, _newest_version(df.sparkSession, path)
    location = f"{path}/data/{uuid.uuid4().hex}"
    df.write.parquet(location)
    entry = [(newest["number"] + 1 if newest else 1, location)]
    spark.createDataFrame(entry, "number long, location string").coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(location)


def table_stream_path(data_dir: str, name: str) -> str:
    """A streaming source path for stored table ``name``.

    File stream sources watch a folder or a glob. A stored table may be a
    single Parquet file, which a source cannot watch directly, so the table
    is addressed through a glob that matches exactly ``<name>.parquet``
    (file or folder); new files landing under a folder table are picked up.
    """
    stem = f"{data_dir.rstrip('/')}/{name}.parque"
    return stem + "[t]"
