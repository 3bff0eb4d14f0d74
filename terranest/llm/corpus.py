"""Column definitions and a reader for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from terranest.sources.tables import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``, selecting only the columns listed in ``TABLE_COLUMNS``."""
    return spark.read.parquet(table_path(folder, name)).select(*TABLE_COLUMNS[name])
