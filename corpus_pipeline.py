"""Corpus preprocessing pipeline: language filtering, toxicity filtering, near-duplicate removal and sequence packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
The three filter stages return only the columns of ``documents``. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terranest.llm.corpus import TABLE_COLUMNS, read_corpus_table
from terranest.llm.jaccard import drop_near_duplicates
from terranest.llm.language import LanguageModel, filter_by_language
from terranest.llm.queries import pack_documents
from terranest.llm.toxicity import fit_toxicity, filter_toxic_documents
from terranest.runtime.scratch import IterationCheckpoint


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half of their text in one or more of the languages labelled in ``docs``.

    Texts that are null, contain no letters or are mostly in other languages are dropped. A document's
    own ``lang`` may be null or wrong, and duplicate rows are kept or dropped together. If no row has
    a ``lang``, every text containing a letter is kept.
    """
    documents = docs.select(*TABLE_COLUMNS["documents"])
    return filter_by_language(documents, LanguageModel.fit(documents))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled documents in ``sf_dir``.

    Only the text is scored, so duplicate rows are kept or dropped together. Null and empty texts score
    like clean examples with no discriminative terms. If there are no toxic examples, all rows are kept.
    """
    model = fit_toxicity(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return filter_toxic_documents(docs.select(*TABLE_COLUMNS["documents"]), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by Jaccard similarity >= 0.8 over five-word shingles.

    Texts without words are not clustered and are always kept. A null id is kept only if its cluster
    has no other id. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(
        docs.select(*TABLE_COLUMNS["documents"]), words=5, threshold=0.8
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 4096-token sequences, returning each chunk with its token ids and checksum.

    Every row is packed regardless of its id. A null or empty text yields only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet.

    Each checkpoint is deleted once the next one is written, so at most two exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
