"""Session settings the jobs read but do not impose, and intermediate tables in the shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session configuration.  Only a local-mode session without
    either gets a fresh temporary folder; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of
    that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="summa-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


class StoredTable:
    """A DataFrame written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the written rows instead of computing them again, a lost
    executor costs no recomputation, and the optimizer knows the table's size,
    so it broadcasts a side of a join only when that side really is small.
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self.path = f"{checkpoint_dir(self._spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(self.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        """Delete the files this object wrote; its rows can't be read afterwards."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to the shared checkpoint folder and read back."""
    return StoredTable(df, name).rows
