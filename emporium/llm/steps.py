"""Results that a job stores between its steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.session import shared_dir


# Deletes a job's shuffle files when it ends. Otherwise they stay until the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Parquet tables in a new folder below the session's shared folder.

    Reading a stored step cuts the lineage: a lost executor repeats nothing before it.
    Columns compress well there, and a step that is no longer needed can go at once, so
    a job with many steps holds only a few of them on disk.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/steps-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Compute ``df`` once and return it as read from disk."""
        path = f"{self.folder}/{name}"
        before = self.spark.conf.get(CLEAN_UP, None)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_UP, before) if before else self.spark.conf.unset(CLEAN_UP)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete stored steps; nothing may read them afterwards."""
        jvm, hadoop = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = f"{self.folder}/{name}"
            if path in self._made:
                place = jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(hadoop).delete(place, True)
                self._made.remove(path)
