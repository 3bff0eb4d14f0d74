"""Queries that run the corpus operators on the tables in a folder, using production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terranest.llm import byte_bpe, shards, spot_signatures, toxicity, warc
from terranest.llm.corpus import read_corpus_table
from terranest.llm.jaccard import jaccard_join
from terranest.llm.language import LanguageModel
from terranest.llm.licences import scan_licences
from terranest.llm.neighbours import NeighbourIndex
from terranest.llm.packing import pack
from terranest.llm.tokens import Encoder, resolve_vocabulary_path
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 over four-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, folder, "documents"), words=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(read_corpus_table(spark, folder, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenise and pack text documents, returning the pieces from ``packing.pack`` with their token ids."""
    return pack(
        documents,
        encode=Encoder(resolve_vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT).encode,
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document, their permissions, and the matching sentences."""
    licences_df = scan_licences(read_corpus_table(spark, folder, "documents"))
    return licences_df.withColumns(
        {name: F.array_join(name, " ") for name in ("licences", "sentences")}
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language mixture, with 20% held out from training."""
    documents = repartition_if_few_files(
        read_corpus_table(spark, folder, "documents")
    ).withColumn("held_out", _is_in_fold(0, of=5))
    prediction = LanguageModel.fit(documents.filter("NOT held_out")).identify("text")
    return documents.select("doc_id", "held_out", prediction.alias("found")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "to_json(found.mixture) AS mixture",
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    ranks_path = resolve_vocabulary_path(BYTE_RANKS)
    documents = repartition_if_few_files(read_corpus_table(spark, folder, "documents"))
    return documents.select(
        "doc_id", byte_bpe.encode("text", ranks_path).alias("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and verify them."""
    archives_path = scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, folder, "pages"),
        archives_path,
        captured_at=datetime.now(UTC),
    )
    return warc.resolve_archived_pages(warc.read_archives(spark, archives_path))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokenised documents to shuffled binary shards, then read back one row per sequence."""
    encoder = Encoder(
        resolve_vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT, id_bytes=2
    )
    shards_path = scratch_path(spark, "shards")
    shards.write_shards(
        read_corpus_table(spark, folder, "documents"),
        shards_path,
        key="epoch-1",
        encode=encoder.encode,
    )
    return (
        shards.read_shards(spark, shards_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and nearest training example, with 25% of the labels held out."""
    documents = repartition_if_few_files(read_corpus_table(spark, folder, "documents"))
    train_labels_df = read_corpus_table(spark, folder, "labels").filter(
        ~_is_in_fold(2, of=4)
    )
    prediction = toxicity.fit_toxicity(documents, train_labels_df).score("text")
    return documents.select(
        "doc_id", _is_in_fold(2, of=4).alias("held_out"), prediction.alias("found")
    ).selectExpr(
        *(
            "doc_id",
            "held_out",
            "found.score",
            f"int(found.score >= {toxicity.THRESHOLD}D) AS predicted",
        ),
        *(
            "get(found.evidence, 0).doc_id AS nearest_example",
            "get(found.evidence, 0).similarity AS similarity",
        ),
    )


def spot_signature_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 over their spot signatures."""
    return spot_signatures.near_duplicates(
        read_corpus_table(spark, folder, "documents")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_corpus_table(spark, folder, "embeddings")
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), count=20
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
