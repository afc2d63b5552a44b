"""Session settings and the shared work folder for stored stage outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library is tuned for; a caller's session keeps its own values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "marketpanel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stored stage outputs (clustering rounds, stage tables) live below it, so
    they survive the loss of an executor and are visible to every node. The
    setting is read from the session; a session without one is an error,
    because a machine-local folder would not be shared.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    return value.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, under this library's own folder."""
    return "/".join([checkpoint_root(spark), "marketpanel", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint root (for one run's scratch data)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made, on whatever storage it lies."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_table(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as Parquet to ``path`` and delete its shuffle files at once.

    Spark otherwise keeps them until its driver next collects garbage, so a job
    of many stored steps would hold the shuffles of all of them on disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


class Scratch:
    """Intermediate tables of one computation, deleted once nothing reads them any more.

    ``store`` works like ``stored``. ``drop`` deletes single tables early; leaving
    the ``with`` block deletes the rest, so what the computation returns must be
    stored elsewhere.
    """

    def __init__(self, spark: SparkSession, *name: str):
        self.spark = spark
        self.folder = fresh_work_path(spark, *name)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            delete_folder(self.spark, f"{self.folder}/{name}")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        delete_folder(self.spark, self.folder)


def stored(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the checkpoint root and read it back.

    Later steps then start from files: a lost executor costs a re-read, not a
    recomputation, and the planner knows the table's size.
    """
    path = fresh_work_path(df.sparkSession, *name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
