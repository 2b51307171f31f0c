"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from shelflake.llm.decontamination import contamination_report, split_question_answer
from shelflake.llm.embeddings import cluster_embeddings
from shelflake.llm.language import identify_language, train_language_model
from shelflake.llm.licences import scan_licences
from shelflake.llm.near_duplicates import cluster_near_duplicates
from shelflake.llm.packing import pack_pieces, tokenize_into_pieces
from shelflake.llm.repeats import remove_repeated_substrings
from shelflake.llm.site_templates import extract_main_text
from shelflake.llm.surrogates import replace_personal_data

SURROGATE_KEY_SETTING = "spark.shelflake.surrogates.secret"
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation secret, or warn and fall back to a public trial key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is unset: surrogates are traceable.", stacklevel=2
        )
    return key or "public trial key"


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training to evaluate the language model."""
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return hash_bucket.eqNullSafe(2)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    pieces = tokenize_into_pieces(read_table(spark, sf_dir, "documents"))
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed).select(*PIECE_COLUMNS)


def find_near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents")).drop(
        "text_digest"
    )


def detect_benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with supporting evidence."""
    benchmark_items = split_question_answer(read_table(spark, sf_dir, "benchmark"))
    return contamination_report(read_table(spark, sf_dir, "documents"), benchmark_items)


def find_repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def detect_document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document and the matching sentence ids."""
    return scan_licences(read_table(spark, sf_dir, "documents"))


def find_near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its cluster and whether it is kept."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"))


def detect_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out())
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def pseudonymise_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates and count the replacements."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark), count_as="n_replaced")
