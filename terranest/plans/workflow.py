"""End-to-end pipeline: the import, rebuild and graph stages, each reading the previous stage's stored output."""

import json
import logging

from pyspark.sql import SparkSession

from terranest.graph.model import Graph
from terranest.hierarchy.build import MIRROR_CAPITAL, CityMirror
from terranest.plans.graph_loading import refresh_graph
from terranest.plans.importing import import_extract
from terranest.plans.rebuilding import define_views, rebuild
from terranest.runtime import files
from terranest.sources.pbf import extract_fingerprint
from terranest.sources.tables import Release, read_table

STAGES = ("import", "rebuild", "graph")

log = logging.getLogger(__name__)


def refresh_all(
    spark: SparkSession,
    extract: str,
    target: str,
    start_at: str | None = None,
    mirror: CityMirror = MIRROR_CAPITAL,
) -> Graph:
    """Refresh all tables in ``target``, and the CSV files in ``target/csv``, from an extract.

    The checkpoint file ``target/_progress.json`` records the inputs and the number of completed stages.
    A run resumes after the last completed stage, unless the extract has changed or ``start_at`` names
    an earlier stage. If a stage fails, its exception propagates and later stages do not run.
    """
    inputs = {"extract": extract_fingerprint(spark, extract), "mirror": repr(mirror)}
    progress = f"{target}/_progress.json"
    n_completed = _count_completed_stages(spark, progress, inputs)
    start_index = n_completed if start_at is None else STAGES.index(start_at)
    if start_index > n_completed:
        raise ValueError(
            f"cannot start at {start_at}: {STAGES[n_completed]} is not complete for this extract"
        )

    def read_raw_table(table: str):
        return read_table(spark, target, table)

    stage_runners = {
        "import": lambda: import_extract(spark, extract, target),
        "rebuild": lambda: rebuild(
            read_raw_table("osm_boundaries"),
            read_raw_table("osm_roads"),
            target,
            mirror,
        ),
        "graph": lambda: refresh_graph(
            Release.read(spark, target), f"{target}/csv", target
        ),
    }
    for stage_index in range(start_index, len(STAGES)):
        files.write_text(
            spark, progress, json.dumps({**inputs, "complete": stage_index})
        )
        log.info("running %s", STAGES[stage_index])
        stage_runners[STAGES[stage_index]]()
    files.write_text(spark, progress, json.dumps({**inputs, "complete": len(STAGES)}))
    if start_index > STAGES.index("rebuild"):
        define_views(spark, target)
    return Graph.read(spark, target)


def _count_completed_stages(
    spark: SparkSession, progress: str, inputs: dict[str, str]
) -> int:
    """Count the stages a previous run completed for the same inputs. A partially written checkpoint counts as 0."""
    try:
        checkpoint = (
            json.loads(files.read_text(spark, progress))
            if files.exists(spark, progress)
            else {}
        )
    except json.JSONDecodeError:
        return 0
    if checkpoint.get("extract") != inputs["extract"]:
        return 0
    return (
        checkpoint["complete"]
        if checkpoint["mirror"] == inputs["mirror"]
        else min(checkpoint["complete"], 1)
    )
