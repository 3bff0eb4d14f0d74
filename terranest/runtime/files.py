"""File system operations missing from the DataFrame API, for any file system that Spark can access."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with special characters escaped."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI. Raises ``FileExistsError`` if it exists and is not empty."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if file_system.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{path} is not empty")
    return to_uri(spark, path)


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if overwriting ``path`` would delete any of the DataFrame's input files."""
    spark = df.sparkSession
    if exists(spark, path):
        output_uri = to_uri(spark, path).replace(":///", ":/")
        input_uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
            "\n", df._jdf.inputFiles()
        ).split("\n")
        if any(
            f"{input_uri}/".replace(":///", ":/").startswith(f"{output_uri}/")
            for input_uri in input_uris
        ):
            raise ValueError(f"{path} is both the source and the target")


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/terranest-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete this folder immediately, leaving its parent in place."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
