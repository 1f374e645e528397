"""File system utilities for local, HDFS and object store paths."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def _locate(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def partitions(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Map partition values to their ``<column>=<value>`` paths. The result is empty if ``folder`` does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    # Fetch the listing from the JVM as a single string to avoid several Py4J calls per entry.
    jvm = spark.sparkContext._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    names = sorted(path.rpartition("/")[2] for path in listing.split("\n"))
    return {
        name.removeprefix(f"{column}="): join_path(folder, name)
        for name in names
        if name.startswith(f"{column}=")
    }


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def created_for_block(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a new folder that is deleted when the ``with`` block exits."""
    create_temp_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _locate(spark, folder)
        fs.delete(hadoop_path, True)


def read_parquet(
    spark: SparkSession,
    schema: StructType | str,
    folders: Sequence[str],
    **options: str,
) -> DataFrame:
    """Read the given Parquet folders, returning an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The folder must not already exist."""
    rows.write.parquet(folder)
    return read_parquet(rows.sparkSession, rows.schema, [folder])
