"""Test that session storage settings propagate to tasks. All credentials and endpoints are dummy values."""

import pyarrow as pa
import pytest

from terranest.plans.importing import import_extract
from terranest.runtime.storage import Storage
from tests.support import settings

S3_SETTINGS = {
    "fs.s3a.access.key": "general",
    "fs.s3a.secret.key": "secret",
    "fs.s3a.bucket.maps.access.key": "of this bucket",
    "fs.s3a.endpoint": "store.invalid:9000",
    "fs.s3a.endpoint.region": "nowhere-1",
    "fs.s3a.connection.ssl.enabled": "false",
}


def test_task_builds_file_system_from_session_config(spark):
    with settings(spark, S3_SETTINGS):
        storage = Storage.of(spark, "s3a://maps/planet.osm.pbf")
    option_names = ["access_key", "secret_key", "endpoint_override", "region", "scheme"]

    def read_options_in_task(_):
        _, (options,) = storage.file_system().__reduce__()
        yield pa.record_batch({"value": [options[name] for name in option_names]})

    rows = (
        spark.range(0, 1, numPartitions=1)
        .mapInArrow(read_options_in_task, "value string")
        .collect()
    )
    assert [row.value for row in rows] == [
        "of this bucket",
        "secret",
        "store.invalid:9000",
        "nowhere-1",
        "http",
    ]
    assert "secret" not in repr(storage)


def test_hdfs_options_include_nameservices(spark):
    with settings(spark, {"dfs.nameservices": "maps"}):
        options = Storage.of(spark, "hdfs://maps/planet.osm.pbf").options
    assert (options["host"], options["extra_conf"]["dfs.nameservices"]) == (
        "hdfs://maps",
        "maps",
    )


def test_unsupported_scheme_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(ValueError, match="scheme ftp"):
        import_extract(
            spark, "ftp://maps.invalid/planet.osm.pbf", str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
