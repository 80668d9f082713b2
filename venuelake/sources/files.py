"""Utilities for the file system Spark is configured to use (HDFS, an object store or local disk)."""

import math
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# Spark's default minimum split size, and the smaller input size at which parsing pages justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**20


class HadoopPath:
    """A path backed by Hadoop's ``FileSystem`` API, which PySpark does not expose publicly."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Return the lexicographically last path matching this glob pattern, if any."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, content: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path_class(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.absolute())

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Change the suffix of matching files in this directory, since Spark's writers have no option for it."""
        for status in self._files.listStatus(self._path):
            source_path = status.getPath()
            if source_path.getName().endswith(old_suffix):
                target_path = self._path_class(
                    self._path,
                    source_path.getName().removesuffix(old_suffix) + new_suffix,
                )
                if not self._files.rename(source_path, target_path):
                    raise OSError(f"could not rename {source_path.toString()}")

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove_now(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)


def repartition_small_scan(df: DataFrame, id_column: str) -> DataFrame:
    """Increase the parallelism of a scan whose files are too small for Spark to split across the cores.

    A few megabytes of compressed pages take far longer to parse than to read, so several tasks read the
    same files and each filters to one hash bucket of ids. This avoids a shuffle. Larger scans are unchanged.
    """
    # The public inputFiles() would fetch every name from the JVM just to count them.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return df
    file_sizes = [HadoopPath(spark, unquote(file)).size() for file in files]
    num_splits = sum(math.ceil(size / _MIN_SPLIT_BYTES) or 1 for size in file_sizes)
    num_buckets = min(num_cores, sum(file_sizes) // _MIN_BYTES_PER_TASK) // num_splits
    if num_buckets <= 1:
        return df
    return reduce(
        DataFrame.union,
        (
            df.filter(pmod(F.hash(id_column), lit(num_buckets)) == n)
            for n in range(num_buckets)
        ),
    )
