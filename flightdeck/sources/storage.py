"""Questions about paths, answered by the file system that Spark uses for them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jvm_path, file_system = _status(spark, path)
    return file_system.exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm_path, file_system = _status(spark, path)
    return file_system.exists(jvm_path) and file_system.getFileStatus(jvm_path).isDirectory()
