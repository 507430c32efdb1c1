"""File system operations that DataFrame readers and writers lack, for any storage Spark supports."""

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of `location`, without the URI scheme or authority."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under `folder`."""
    file_system, path = resolve(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid Py4J round trips for each entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = resolve(spark, location)
    file_system.create(path, False).close()


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
