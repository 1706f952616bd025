"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import posixpath
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Maps each Hadoop URI scheme that Arrow supports to its Arrow equivalent.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_COPY_BUFFER_BYTES = 1 << 20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM, since one Py4J call per entry takes seconds for a large directory.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    names = map(
        posixpath.basename,
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0"),
    )
    return sorted(name for name in names if name and not name.startswith(("_", ".")))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def concatenate_files(
    spark: SparkSession, source_paths: Iterable[str], target_path: str
) -> None:
    """Concatenate the source files into a new file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, target_path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for source_path in source_paths:
            with closing(
                fs.open(_get_fs_and_path(spark, source_path)[1])
            ) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the file system rejects the rename."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI, for tasks that open it without Spark's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow can open in a task, using the executor environment's credentials.

    Fails fast with ``ValueError`` if Arrow does not support the file system.
    """
    uri = spark._jvm.org.apache.hadoop.fs.Path(path).toUri()
    scheme, _, rest = (
        uri.toASCIIString() if uri.getAuthority() else qualified_uri(spark, path)
    ).partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot open {path}; use one of these schemes: {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"
