"""Named queries over a data directory that report the effects of a change feed."""

from pyspark.sql import DataFrame, SparkSession
from terranest.sources.tables import Elements, read_table
