"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, lit, struct, when

from shelflake.llm.arrays import to_binary_column, iter_chunk_slices, release_memory
from shelflake.llm.steps import ship_package, encode_utf8
from shelflake.llm.words import CHUNK_BYTES, character_class, code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_NUM_SLABS = 16
_LANGUAGES_PER_FLUSH = 32
_COUNTS_SCHEMA = "language int, slab int, documents long, counts binary"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes log priors and n-gram bucket log-probabilities, using 1 MB per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its posterior probability for each UTF-8 text."""
        buckets, starts, has_letter = _ngram_buckets(texts)
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for total, weights in zip(log_likelihoods, self.log_probabilities):
            for bucket_ids in buckets:
                total += np.add.reduceat(
                    weights.take(bucket_ids), starts, dtype=np.float64
                )
        # Average over n-gram sizes so that each character counts once rather than once per size.
        log_joint = log_likelihoods / _MAX_NGRAM_SIZE + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=0)]
        columns = [
            np.where(has_letter, predictions, UNDETERMINED),
            np.where(has_letter, posterior, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(labelled: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model on character 1- to 4-gram counts of the full ``text``, grouped by ``lang``.

    Rows with a null language, null text or no letters are ignored. Duplicate rows each count.
    Tasks shuffle only partial aggregates, and the model size depends only on the number of
    languages, which must not exceed ``MAX_LANGUAGES``.
    """
    ship_package(labelled.sparkSession)
    training_docs = labelled.filter(col("lang").isNotNull()).select("lang", "text")
    language_rows = training_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The labels hold more than {MAX_LANGUAGES} languages.")
    languages = sorted(row.lang for row in language_rows)
    lang_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    slab_counts = (
        training_docs.select(
            lang_idx.cast("int").alias("language"),
            _bytes_if_has_letter(col("text")).alias("text"),
        )
        .mapInArrow(_count_ngrams, _COUNTS_SCHEMA)
        .groupBy("language", "slab")
        .applyInArrow(_merge_counts, _COUNTS_SCHEMA)
    )
    counts = np.zeros((len(languages), _BUCKETS), np.float32)
    doc_counts = np.zeros(len(languages))
    for row in slab_counts.collect():
        counts[row.language].reshape(_NUM_SLABS, -1)[row.slab] = np.frombuffer(
            row.counts, np.int64
        )
        doc_counts[row.language] = row.documents
    trained_indices = np.flatnonzero(doc_counts)
    counts, seen = counts[trained_indices], counts.any(axis=0)
    # Unseen n-grams and the trailing sentinel bucket carry no evidence, so their weights stay zero.
    weights = np.zeros((len(trained_indices), _BUCKETS + 1), np.float32)
    smoothed = counts[:, seen] + smoothing
    weights[:, np.flatnonzero(seen)] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(doc_counts[trained_indices] / doc_counts.sum())
    return LanguageModel(
        [languages[index] for index in trained_indices], log_priors, weights
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

    Only ``text`` is read, without truncation. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Ties are broken alphabetically.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, preserving the columns.

    If the model has no languages, texts cannot be scored and only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    score = _predict_language(docs, model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def detect_language(texts: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(texts, CHUNK_BYTES)
        predictions = pa.concat_arrays(
            [broadcast_model.value.predict(texts[chunk]) for chunk in chunks]
        )
        release_memory()
        return predictions

    return detect_language(_bytes_if_has_letter(docs["text"]))


def _bytes_if_has_letter(text: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` if it contains a letter.

    The raw text is checked because normalisation can turn symbols into letters.
    """
    return encode_utf8(when(text.rlike(r"\p{L}"), text))


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram buckets by size and position, text start offsets and a has-letter mask.

    Each run of non-word characters is collapsed to a single space.
    """
    chars, bounds = code_points(texts)
    has_letter = np.logical_or.reduceat(
        character_class(r"\p{L}").take(chars), bounds[:-1]
    )
    in_word = character_class(r"[\p{L}\p{M}]").take(chars)
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[bounds[:-1]] = True
    ends = np.cumsum(np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64))
    starts = np.concatenate([[0], ends[:-1]])
    chars = np.where(in_word, chars, np.uint32(ord(" ")))[keep_mask]
    buckets = np.empty((_MAX_NGRAM_SIZE, len(chars)), np.intp)
    hashes = np.zeros(len(chars), np.uint32)
    for shift, bucket_ids in enumerate(buckets):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(chars, -shift)) * np.uint32(
            0x9E3779B1
        )
        bucket_ids[:] = hashes >> (32 - _BUCKET_BITS)
        for offset_from_end in range(1, shift + 1):
            bucket_ids[np.maximum(ends - offset_from_end, starts)] = _BUCKETS
    return buckets, starts, has_letter


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[int, np.ndarray] = {}
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            if (
                language not in counts_by_language
                and len(counts_by_language) == _LANGUAGES_PER_FLUSH
            ):
                yield _build_slab_batch(*counts_by_language.popitem())
            counts = counts_by_language.setdefault(
                language, np.zeros(_BUCKETS + 1, np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
                buckets, starts, has_letter = _ngram_buckets(texts[chunk])
                buckets[:, starts[~has_letter]] = _BUCKETS
                counts[:-1] += np.bincount(buckets.ravel(), minlength=_BUCKETS + 1)[:-1]
                counts[-1] += has_letter.sum()
    for language, counts in counts_by_language.items():
        yield _build_slab_batch(language, counts)
    release_memory()


def _build_slab_batch(language: int, counts: np.ndarray) -> pa.RecordBatch:
    """Build one row per slab (bucket range). The last element of ``counts`` is the document count."""
    return pa.record_batch(
        {
            "language": np.full(_NUM_SLABS, language, np.int32),
            "slab": np.arange(_NUM_SLABS, dtype=np.int32),
            "documents": np.full(_NUM_SLABS, counts[-1]),
            "counts": to_binary_column(
                counts, np.arange(_NUM_SLABS + 1) * (_BUCKETS // _NUM_SLABS)
            ),
        }
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_BUCKETS // _NUM_SLABS, np.int64)
    doc_count = 0
    for batch in batches:
        doc_count += pc.sum(batch["documents"]).as_py()
        for partial_counts in batch["counts"]:
            counts += np.frombuffer(partial_counts.as_buffer(), np.int64)
    group_key = {name: batch[name][:1] for name in ("language", "slab")}
    yield pa.record_batch(
        {**group_key, "documents": [doc_count], "counts": [counts.tobytes()]}
    )
