"""Convert raw documents into packed training sequences.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data directory must contain
``documents.parquet`` and ``benchmark.parquet``.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns,
regardless of their names. All columns are nullable, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelflake.llm.decontamination import drop_contaminated, split_question_answer
from shelflake.llm.language import drop_unidentified, train_language_model
from shelflake.llm.near_duplicates import drop_near_duplicates
from shelflake.llm.packing import pack_pieces, tokenize_into_pieces
from shelflake.llm.queries import PIECE_COLUMNS, is_held_out, read_table, surrogate_key
from shelflake.llm.steps import checkpoint_step
from shelflake.llm.surrogates import replace_personal_data
from shelflake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no identifiable language.

    The model is trained on the documents' own labels. Unlabeled documents can still be kept.
    """
    return drop_unidentified(docs, train_language_model(docs.filter(~is_held_out())))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in every row and recompute ``n_chars`` if present (null for null text)."""
    pseudonymised_df = replace_personal_data(docs, surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    Null or empty text yields only the end token. ``assemble_sequences`` concatenates and pads
    the pieces.
    """
    packed_df = pack_pieces(tokenize_into_pieces(docs))
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
