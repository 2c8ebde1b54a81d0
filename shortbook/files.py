"""File and folder utilities for any file system that Spark can read."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from `DataFrame.inputFiles`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_scan_paths(scan: DataFrame) -> DataFrame:
    """Return the `path` of every input file of a scan, including zero-byte files, which produce no rows.

    Paths go directly from Spark's file index to the executors, without entering Python or a query plan.
    """
    spark = scan.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


class TemporaryFolder:
    """A randomly named temporary folder under `parent`. Only folders created this way can be removed."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/temporary-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
