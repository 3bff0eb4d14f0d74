"""Build and maintain an administrative hierarchy from OpenStreetMap data."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from terranest.catalog import PACKAGES, get_named_queries
from terranest.hierarchy.build import MIRROR_CAPITAL, CityMirror
from terranest.hierarchy.checks import KeyViolationError
from terranest.plans import (
    checking,
    cleaning,
    graph_loading,
    importing,
    publishing,
    rebuilding,
    updating,
    workflow,
)
from terranest.runtime.session import build_session
from terranest.sources.pbf import read_extract
from terranest.sources.tables import Features, Release, read_table, register_tables
from terranest.streaming.target import StreamTarget


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A missing input or a broken key ends it with a one-line message."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("terranest").setLevel(logging.INFO)
    if args.command == "list":
        _list_queries()
        return
    try:
        args.run(
            SparkSession.getActiveSession() or build_session(dict(args.conf)), args
        )
    except (FileNotFoundError, KeyViolationError) as error:
        parser.exit(1, f"terranest {args.command}: {error}\n")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a binary extract into the raw boundary, place and road tables."""
    importing.import_extract(
        spark, args.extract, args.target, args.web_mercator, args.repair
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the level tables, the road table and the address views from the raw tables."""
    raw = (
        read_table(spark, args.raw, name) for name in ("osm_boundaries", "osm_roads")
    )
    rebuilding.rebuild(
        *raw, args.target, _build_city_mirror(args), args.strict, args.cluster_roads
    )


def _graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a release as CSV files and load them into the graph tables."""
    graph_loading.refresh_graph(
        Release.read(spark, args.release), args.csv, args.target
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a release as the four graph CSV files."""
    graph_loading.export_graph(Release.read(spark, args.release), args.csv)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load four graph CSV files into the graph tables, and quarantine the records that they cannot take."""
    graph_loading.load_graph_with_audit(spark, args.csv, args.target)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show level counts, table sizes, orphans and sample chains."""
    checking.check(
        read_table(spark, args.raw, "osm_boundaries"),
        Release.read(spark, args.release),
        sys.stdout,
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a release anew with one row per id and one consistent chain of ancestors each."""
    cleaning.clean_release(Release.read(spark, args.release), args.target)


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the eight domain tables into a database of the catalog."""
    publishing.copy_domain_tables(
        Release.read(spark, args.release), args.database, args.location
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the raw tables as a dataset folder."""
    publishing.publish_raw_tables(Features.read(spark, args.raw), args.dataset)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run import, rebuild and graph, resuming where an earlier run stopped."""
    workflow.refresh_all(
        spark, args.extract, args.target, args.start_at, _build_city_mirror(args)
    )


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store an extract's elements and features in the form that change feeds can update."""
    elements = read_extract(spark, args.extract)
    updating.store_elements(elements, args.store)
    updating.store_features(elements, args.store)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the osm_changes table of a data folder to a store."""
    updating.update(spark, args.store, read_table(spark, args.data, "osm_changes"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume a stream over a data folder."""
    get_named_queries("streaming")[args.name](
        spark, args.data, StreamTarget(spark, args.target, args.interval)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder, and show or store its result."""
    result = get_named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the result of a Spark SQL statement over the tables of a folder."""
    register_tables(spark, args.data)
    spark.sql(args.statement).show(truncate=False)


def _list_queries() -> None:
    for package in PACKAGES:
        print(package)
        for name, function in get_named_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(function).splitlines()[0]}")


def _build_city_mirror(args: argparse.Namespace) -> CityMirror:
    names = (
        None
        if args.mirror_all
        else tuple(name.strip(" ").lower() for name in args.mirror)
    )
    return CityMirror(names, args.only_if_missing)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="terranest", description=__doc__)
    setting = {
        "type": lambda text: text.split("=", 1),
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    }
    parser.add_argument("--conf", action="append", default=[], **setting)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(run, *paths: str, names: Sequence[str] = ()) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help="see the list command"
            )
        for path in paths:
            added.add_argument(path)
        return added

    import_ = command(_import, "extract", "target")
    import_.add_argument(
        "--web-mercator", action="store_true", help="store metres instead of degrees"
    )
    import_.add_argument(
        "--repair",
        action="store_true",
        help="also recover boundaries whose rings do not close",
    )
    rebuild = command(_rebuild, "raw", "target")
    rebuild.add_argument(
        "--strict", action="store_true", help="fail if an id repeats in a domain table"
    )
    rebuild.add_argument(
        "--cluster-roads",
        action="store_true",
        help="order the road table by region and class",
    )
    command(_graph, "release", "csv", "target")
    refresh = command(_refresh, "extract", "target")
    refresh.add_argument(
        "--start-at",
        choices=workflow.STAGES,
        help="run this stage and the later ones again",
    )
    for mirroring in (rebuild, refresh):
        mirroring.add_argument(
            "--mirror",
            nargs="*",
            default=MIRROR_CAPITAL.names,
            help="provinces that are also cities",
        )
        mirroring.add_argument(
            "--mirror-all",
            action="store_true",
            help="mirror provinces whatever their name",
        )
        mirroring.add_argument(
            "--only-if-missing",
            action="store_true",
            help="mirror no province that has a city",
        )
    command(_check, "raw", "release")
    command(_clean, "release", "target")
    command(_export, "release", "csv")
    command(_load, "csv", "target")
    command(_copy, "release", "database").add_argument(
        "--location", help="the folder of a new database"
    )
    command(_publish, "raw", "dataset")
    command(_store, "extract", "store")
    command(_update, "store", "data")
    stream = command(
        _stream, "data", "target", names=list(get_named_queries("streaming"))
    )
    stream.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    query = command(_query, "data", names=list(get_named_queries()))
    query.add_argument("--output", help="write the result to this new Parquet folder")
    command(_sql, "data", "statement")
    commands.add_parser("list", help="List the named queries.")
    return parser
