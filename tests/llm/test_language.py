"""Tests for language identification: held-out accuracy and edge cases."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_if, expr

from shelflake.llm.language import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from shelflake.llm.queries import detect_document_languages, read_table
from tests.llm.corpus import documents, table

ENGLISH_TEXT = (
    "the children went through the woods and they thought that it was the right way"
)
GERMAN_TEXT = (
    "die Kinder gingen durch den Wald und sie dachten daß es der richtige Weg wäre"
)


def train_model(spark, rows):
    return train_language_model(table(spark, rows, lang=pa.string(), text=pa.string()))


def test_held_out_accuracy(spark, sample_dir):
    labels = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out = (
        detect_document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    total, correct = held_out.agg(
        count("*"), count_if(expr("lang = lang_pred"))
    ).first()
    assert total > 200 and correct / total > 0.98


def test_handles_edge_case_texts(spark):
    invalid_rows = [(None, ENGLISH_TEXT), ("xx", None), ("yy", "12 34")]
    model = train_model(
        spark, [("en", ENGLISH_TEXT), ("de", GERMAN_TEXT), *invalid_rows]
    )
    assert model.languages == ["de", "en"]
    texts = [
        None,
        "",
        "12 ℃ ™ 😀",
        "THE WAY",
        "der Weg",
        "語",
        f"{ENGLISH_TEXT * 50} {GERMAN_TEXT * 20_000}",
    ]
    docs = documents(spark, [*enumerate(texts), (None, "THE WAY")])
    actual = identify_language(docs, model).collect()
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "en",
        "de",
        "en",
        "de",
        "en",
    ]
    assert [row.score for row in actual[:3]] == [0, 0, 0]
    assert actual[5].score == pytest.approx(0.5, abs=0.05) and actual[6].score == 1
    assert actual[3].score == actual[7].score
    identified_df = drop_unidentified(docs, model, min_score=0.8)
    assert identified_df.columns == docs.columns
    assert [row.doc_id for row in identified_df.collect()] == [3, 4, 6, None]


def test_ties_are_broken_alphabetically(spark):
    model = train_model(spark, [("b", ENGLISH_TEXT), ("a", ENGLISH_TEXT)])
    [row] = identify_language(documents(spark, [(1, "the way")]), model).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)
    assert identify_language(documents(spark, []), model).collect() == []


def test_handles_empty_training_set(spark):
    model = train_model(spark, [])
    docs = documents(spark, [(1, "words"), (2, "1"), (3, None)])
    assert {row.lang_pred for row in identify_language(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in drop_unidentified(docs, model).collect()] == [1]
