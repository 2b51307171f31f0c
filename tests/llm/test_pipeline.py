"""Tests that each stage consumes the previous stage's output and affects the packed sequences."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from shelflake.llm.queries import SURROGATE_KEY_SETTING
from shelflake.llm.steps import checkpoint_step
from tests.llm.corpus import (
    TOKENIZER_FILE,
    documents,
    replace_random_words,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark = table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.conf.set(SURROGATE_KEY_SETTING, "made up for the test")
    yield str(tmp_path)
    spark.conf.unset(SURROGATE_KEY_SETTING)


def create_corpus_df(spark, rows):
    metadata_columns = {
        "lang": when(col("doc_id") != 2, "xx"),
        "n_chars": lit(None).cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns)


def test_each_stage_takes_effect(spark, data_dir):
    email = "someone@example.com"  # Synthetic address
    rows = [
        (1, generate_text(1, 200)),
        (1, generate_text(1, 200)),
        (2, generate_text(2, 3000)),
        (None, generate_text(0, 9)),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, "1 2 3"),
        (6, replace_random_words(generate_text(1, 200), 0, 1)),
    ]
    rows += [
        (7, f"{generate_text(7, 99)} {BENCHMARK_ITEM}"),
        (8, f"{generate_text(8, 50)} {email}"),
    ]
    docs, outputs = create_corpus_df(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == create_corpus_df(spark, []).columns
        docs = checkpoint_step(stage(spark, docs, data_dir))
        outputs.append(docs.orderBy("doc_id", "start").collect())
    assert [[row.doc_id for row in rows] for rows in outputs[:4]] == [
        [None, 1, 1, 2, 6, 7, 8],
        [None, 1, 2, 7, 8],
        [None, 1, 2, 8],
        [None, 1, 2, 8],
    ]
    assert (
        re.search(r" \w{7}@\w{7}\.com$", outputs[3][-1].text)
        and email not in outputs[3][-1].text
    )
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    for doc in outputs[3]:
        ids = b"".join(piece.ids for piece in outputs[4] if piece.doc_id == doc.doc_id)
        assert tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) == doc.text
        assert doc.n_chars == len(doc.text)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in outputs[4])


def test_handles_empty_corpus(spark, data_dir):
    create_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
