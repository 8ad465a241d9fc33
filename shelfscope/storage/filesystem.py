"""Path operations for any Hadoop-compatible file system (local, HDFS, object stores)."""

import re
from typing import NamedTuple
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}


class PathUsage(NamedTuple):
    """File count and total size at or under a path."""

    files: int
    bytes: int


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *segments: str) -> str:
    """Append path ``segments`` to ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    if re.match(r"\w+:/", path):
        return path
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_arrow_readable(path: str) -> bool:
    """Return whether Python workers can open the fully qualified path through Arrow."""
    return path.partition(":")[0] in _ARROW_SCHEMES


def to_arrow_uri(path: str) -> str:
    """Convert a fully qualified path to the URI that ``pyarrow.fs`` expects."""
    scheme, _, rest = path.partition(":")
    if not is_arrow_readable(path):
        raise ValueError(
            f"Tasks cannot open {path}; its scheme must be one of {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single string, because each Py4J call into the JVM is slow.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.collection.mutable.ArraySeq")
        .make(paths)
        .mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def get_disk_usage(spark: SparkSession, path: str) -> PathUsage:
    """Return the count and total size of the files at or under the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathUsage(summary.getFileCount(), summary.getLength())


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, fully qualified paths of the files that Spark's readers discover at the path."""
    return sorted(map(unquote, spark.read.text(path).inputFiles()))


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def count_parquet_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a single Parquet file."""
    return _read_parquet_footer(spark, path).getBlocks().size()


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Return the number of rows in a single Parquet file."""
    return sum(
        row_group.getRowCount()
        for row_group in _read_parquet_footer(spark, path).getBlocks()
    )


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the physical schema of a single Parquet file as a string."""
    return (
        _read_parquet_footer(spark, path)
        .getFileMetaData()
        .getSchema()
        .getFields()
        .toString()
    )


def _read_parquet_footer(spark: SparkSession, path: str) -> JavaObject:
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return reader.readFooter(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, path)[1]
    )


def get_modified_millis(spark: SparkSession, path: str) -> int:
    """Return the path's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the non-empty files at the paths as ``(path, modificationTime, length, content)``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short hash of the path, size and modification time of every non-empty file at or under the paths."""
    checksum = (
        read_binary_files(spark, *paths)
        .agg(bit_xor(xxhash64("path", "modificationTime", "length")))
        .first()[0]
    )
    return f"{(checksum or 0) % 2**64:016x}"


def set_modified_millis(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, millis, -1)


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file and return whether this call created it. Atomic on stores that support exclusive create."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system does a non-atomic check-then-create, so use java.io.File instead.
        return getattr(spark._jvm, "java.io.File")(
            fs.makeQualified(hadoop_path).toUri().getPath()
        ).createNewFile()
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
        return False
    return True


def delete_owned_path(spark: SparkSession, own_path: str) -> None:
    """Recursively delete a file or directory that the caller named and created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, own_path)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a directory that this application just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, own_folder: str) -> None:
    """Immediately delete a directory that this application registered with ``delete_on_exit``."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
