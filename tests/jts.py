"""Helpers for cross-checking geometry against the JTS library bundled with Spark."""

from pyspark.sql import SparkSession


def read_text(spark: SparkSession, wkt: str):
    return spark._jvm.org.locationtech.jts.io.WKTReader().read(wkt)


def to_jts(spark: SparkSession, geom: dict):
    def format_wkt_list(items) -> str:
        return f"({', '.join(items)})"

    parts = [
        [format_wkt_list(f"{v['x']!r} {v['y']!r}" for v in ring) for ring in part]
        for part in geom["parts"]
    ]
    if geom["kind"] == "area":
        return read_text(
            spark, f"MULTIPOLYGON {format_wkt_list(map(format_wkt_list, parts))}"
        )
    return read_text(
        spark, f"{'POINT' if geom['kind'] == 'point' else 'LINESTRING'} {parts[0][0]}"
    )


def boxes_intersect(a: dict, b: dict) -> bool:
    return (
        a["xmin"] <= b["xmax"]
        and b["xmin"] <= a["xmax"]
        and a["ymin"] <= b["ymax"]
        and b["ymin"] <= a["ymax"]
    )
