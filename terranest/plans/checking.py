"""Check job: print four human-readable data quality reports for a release."""

import sys
from collections.abc import Sequence
from typing import TextIO

from pyspark.sql import DataFrame, Row

from terranest.addresses.views import address_units, sample_hierarchy
from terranest.hierarchy.checks import (
    count_boundaries_by_level,
    orphan_counts,
    table_sizes,
)
from terranest.operators.joins import union_by_name
from terranest.runtime.parallel import run_concurrently
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Release

SECTION_TITLES = {
    "levels": "Raw boundaries per level",
    "sizes": "Rows per domain table",
    "orphans": "Units outside every unit of the level above",
}


def check(
    boundaries: DataFrame, release: Release, out: TextIO | None = None
) -> DataFrame:
    """Print the reports to ``out`` (stderr by default) and return their counts.

    The result has ``report``, ``item`` and ``cnt``. Findings do not fail the job or modify any table.
    """

    def compute_counts() -> DataFrame:
        level_counts = count_boundaries_by_level(boundaries).selectExpr(
            "string(hierarchy_level) AS item", "cnt", "hierarchy_level AS position"
        )
        reports = zip(
            SECTION_TITLES,
            (level_counts, table_sizes(release), orphan_counts(release.units)),
        )
        return materialise(
            union_by_name(
                df.selectExpr(f"'{name}' AS report", "*") for name, df in reports
            )
        )

    sample = sample_hierarchy(address_units(release.units))
    counts, sample_rows = run_concurrently(
        boundaries.sparkSession, [compute_counts, sample.collect]
    )
    count_rows = sorted(counts.collect(), key=lambda row: row.position)
    for report, title in SECTION_TITLES.items():
        _print_table(
            title,
            ["item", "cnt"],
            [row for row in count_rows if row.report == report],
            out or sys.stderr,
        )
    _print_table("Sample chains", sample.columns, sample_rows, out or sys.stderr)
    return counts.select("report", "item", "cnt")


def _print_table(
    title: str, columns: Sequence[str], rows: Sequence[Row], out: TextIO
) -> None:
    cells = [
        columns,
        *(
            ["-" if row[c] is None else " ".join(str(row[c]).split()) for c in columns]
            for row in rows
        ),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    table = (
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in cells
    )
    print(title, *table, sep="\n  ", end="\n\n", file=out)
