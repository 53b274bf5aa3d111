"""Helpers for small files and folder listings on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from orderlake.errors import LocationError


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return True if a file or folder exists at ``location``."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return True if ``location`` is a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return a file's last modification time in epoch milliseconds."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).getModificationTime()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match a glob pattern; empty if the folder is missing."""
    file_system, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    matches = file_system.globStatus(path)
    if not matches:
        return []
    # Join the paths in the JVM, since fetching thousands one by one over Py4J would take seconds.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return [entry.rpartition("/")[2] for entry in listing.split("\n")]


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or replace a small file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or replace a small UTF-8 file."""
    write_bytes(spark, location, text.encode())


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including the file system scheme."""
    default_fs, _ = _get_filesystem_and_path(spark, "/")
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.makeQualified(
        default_fs.getUri(), default_fs.getWorkingDirectory()
    ).toString()


def require_disjoint_paths(spark: SparkSession, output: str, *others: str) -> None:
    """Raise `LocationError` if ``output`` equals, contains or is nested under any of ``others``.

    Spark clears a Parquet location before overwriting it, so an overlap could delete job input.
    """

    def to_prefix(location: str) -> str:
        return qualify_path(spark, location).rstrip("/") + "/"

    output_prefix = to_prefix(output)
    for other, other_prefix in zip(others, map(to_prefix, others)):
        if output_prefix.startswith(other_prefix) or other_prefix.startswith(
            output_prefix
        ):
            raise LocationError(f"The output {output} overlaps {other}.")
