"""File access from executor tasks, using the session's storage configuration."""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import SplitResult, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from terranest.runtime import files


@dataclass(frozen=True)
class Storage:
    """The Arrow file system class and options that tasks use to access a path.

    It is created on the driver and serialised with the job, so tasks open files with the same
    credentials and endpoints that Spark uses to list them.
    """

    kind: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    bucket: str = ""

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Self:
        """Return the storage for ``path``. Raises ``ValueError`` if its URI scheme is unsupported."""
        parsed_uri = urlsplit(
            path if urlsplit(path).scheme else files.to_uri(spark, path)
        )
        match parsed_uri.scheme:
            case "file":
                return cls("LocalFileSystem")
            case "hdfs" | "viewfs":
                return cls("HadoopFileSystem", _hadoop_options(spark, parsed_uri))
            case "s3" | "s3a":
                return cls(
                    "S3FileSystem",
                    _s3_options(spark, parsed_uri.netloc),
                    parsed_uri.netloc,
                )
            case "gs":
                return cls(
                    "GcsFileSystem",
                    {"project_id": _get_hadoop_conf(spark, "fs.gs.").get("project.id")},
                    parsed_uri.netloc,
                )
            case "abfs" | "abfss":
                account_key = _get_hadoop_conf(spark, "fs.azure.account.key.").get(
                    parsed_uri.hostname
                )
                azure_options = {
                    "account_name": parsed_uri.hostname.partition(".")[0],
                    "account_key": account_key,
                }
                return cls("AzureFileSystem", azure_options, parsed_uri.username)
        raise ValueError(
            f"tasks cannot open files with the scheme {parsed_uri.scheme}: {path}"
        )

    def open(self, uri: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.file_system().open_input_file(self._path(uri))

    @contextlib.contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to ``uri`` on success, so task retries and failures are safe."""
        file_system = self.file_system()
        path = self._path(uri)
        temp_path = posixpath.join(
            posixpath.dirname(path), f".attempt-{uuid.uuid4().hex}"
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        file_system.move(temp_path, path)

    def file_system(self) -> pyarrow.fs.FileSystem:
        """Create a new Arrow file system instance for this storage."""
        return getattr(pyarrow.fs, self.kind)(**self.options)

    def _path(self, uri: str) -> str:
        return self.bucket + unquote(urlsplit(uri).path)


def _get_hadoop_conf(spark: SparkSession, prefix: str) -> dict[str, str]:
    return dict(
        spark._jsparkSession.sessionState().newHadoopConf().getPropsWithPrefix(prefix)
    )


def _hadoop_options(spark: SparkSession, parsed_uri: SplitResult) -> dict[str, object]:
    prefixes = ("dfs.", "fs.defaultFS", "fs.viewfs.", "hadoop.security.")
    settings = {
        prefix + key: value
        for prefix in prefixes
        for key, value in _get_hadoop_conf(spark, prefix).items()
    }
    host = (
        f"{parsed_uri.scheme}://{parsed_uri.netloc.partition(':')[0]}"
        if parsed_uri.netloc
        else "default"
    )
    return {"host": host, "port": parsed_uri.port or 0, "extra_conf": settings}


def _s3_options(spark: SparkSession, bucket: str) -> dict[str, object]:
    settings = _get_hadoop_conf(spark, "fs.s3a.") | _get_hadoop_conf(
        spark, f"fs.s3a.bucket.{bucket}."
    )
    s3a_to_arrow = {
        "access.key": "access_key",
        "secret.key": "secret_key",
        "session.token": "session_token",
        "endpoint": "endpoint_override",
        "endpoint.region": "region",
    }
    options = {
        option: settings[key]
        for key, option in s3a_to_arrow.items()
        if settings.get(key)
    }
    return options | {
        "scheme": (
            "http" if settings.get("connection.ssl.enabled") == "false" else "https"
        )
    }
