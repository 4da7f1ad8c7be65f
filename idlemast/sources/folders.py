"""File system operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``, which must not exist yet."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a success marker, meaning that its write completed."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a success marker in ``folder``, for writes that don't create one themselves."""
    file_system, marker = _get_fs_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    file_system.createNewFile(marker)


def list_complete_partitions(
    spark: SparkSession, folder: str, column: str
) -> list[str]:
    """Return the values of the ``<column>=<value>`` partitions that have a success marker, using a single listing."""
    escaped_folder = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
    file_system, pattern = _get_fs_and_path(
        spark, f"{escaped_folder}/{column}=*/{_SUCCESS_MARKER}"
    )
    markers = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(pattern)
    )
    return re.findall(
        rf"/{column}=([^/]*)/{_SUCCESS_MARKER}",
        _to_jvm_sequence(spark, markers).mkString("\n"),
    )


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write table metadata to a small text file. Spark's readers skip it if its name starts with an underscore."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the text written by ``write_metadata_file``, or an empty string if the file doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def listed_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including empty files that produce no rows."""
    spark = df.sparkSession
    input_files = _to_jvm_sequence(spark, df._jdf.inputFiles())
    uris = spark._jsparkSession.createDataset(
        input_files, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    decode_expr = "replace(url_decode(replace(value, '+', '%2B')), ':///', ':/')"
    return DataFrame(uris.toDF(), spark).selectExpr(f"{decode_expr} AS path")


class ScratchDir:
    """A randomly named temporary directory for the current run. The library never deletes anything else."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "scratch"
    ) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Register the directory for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._location)


def _to_jvm_sequence(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a JVM array in a Scala Seq for bulk use. Iterating over it in Python would cost one Py4J call per element."""
    return getattr(spark._jvm, "scala.Predef").genericWrapArray(array).toSeq()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
