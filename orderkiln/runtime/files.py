"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_files(df: DataFrame) -> bool:
    """Return whether a DataFrame has any input files. The file list stays in the JVM."""
    return len(df._jdf.inputFiles()) > 0


def get_base_dir(spark: SparkSession, source: str) -> str:
    """Return the deepest directory that covers a file, directory or glob, without the scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath().rstrip("/")


def relative_path(uri: Column, base_dir: str) -> Column:
    """Return the decoded path of a file URI relative to `base_dir`, as returned by `get_base_dir`."""
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(path, F.lit(len(base_dir) + 2))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON metadata written by `write_note`, or return None if the file does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON metadata file atomically, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop.Path(path), options)
