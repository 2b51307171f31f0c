"""Benchmark decontamination: detect benchmark items in training documents.

Items are indexed with BM25 using word bigrams as terms. Each document passage is used as a query to
retrieve all candidate items above a score threshold. Each candidate is then verified by checking
that enough of its question and answer appear verbatim near that passage.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    octet_length,
    pmod,
    split,
    struct,
    xxhash64,
)

from shelflake.llm.arrays import iter_chunk_slices, release_memory
from shelflake.llm.bm25 import Bm25Index
from shelflake.llm.steps import document_key, ship_package, encode_utf8, checkpoint_step
from shelflake.llm.words import CHUNK_BYTES, ngram_hashes, word_hashes

_DOC_KEY_SCHEMA = "doc struct<id: long, mark: long>"
_METRIC_COLUMNS = ["bm25", "overlap", "question_overlap", "answer_overlap"]
_LEAK_SCHEMA = f"{_DOC_KEY_SCHEMA}, item_id long, " + ", ".join(
    f"{name} double" for name in _METRIC_COLUMNS
)
_ANSWER_LABEL = r"(?i)(?:\banswer|\n\h*a)\h*:"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size limits for leak detection.

    Passages are sliding windows of ``2 * stride`` words, starting every ``stride`` words. An item
    is a candidate if a passage reaches ``min_bm25`` as a fraction of the item's full score. Overlap
    is the fraction of the item's words covered by n-grams of ``run_words`` words found near those
    passages. It must reach ``min_overlap`` overall and, with ``require_answer``, in the question
    and answer separately. Items with fewer than ``min_words`` words are too short to match reliably
    and are skipped. ``index_bytes`` limits the amount of item text per index.
    """

    min_bm25: float = 0.3
    min_overlap: float = 0.5
    require_answer: bool = False
    run_words: int = 4
    min_words: int = 5
    stride: int = 64
    index_bytes: int = 16 << 20


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` on an "Answer:" label. The answer is null if there is no label."""
    parts = split("text", _ANSWER_LABEL, 2)
    return benchmark.select(
        "item_id", get(parts, 0).alias("question"), get(parts, 1).alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc``, ``item_id``, ``bm25`` and the overlap metrics for each document-item match.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. A null or empty question
    or answer has a null overlap. Case, punctuation and whitespace are ignored. The index is
    broadcast, so item sets larger than ``index_bytes`` are sharded, with one corpus scan per shard.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(
        document_key(docs).alias("doc"), encode_utf8(docs["text"]).alias("text")
    )
    text_columns = [
        encode_utf8(items[name]).alias(name) for name in ("question", "answer")
    ]
    items = items.select(items["item_id"].cast("long"), *text_columns).distinct()
    item_bytes = octet_length("question") + octet_length("answer") + 64
    num_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / config.index_bytes
    )

    def scan_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            pmod(xxhash64(*items.columns), lit(num_shards)) == shard
        )
        index = spark.sparkContext.broadcast(_ItemIndex(shard_items.toArrow(), config))
        leaks = checkpoint_step(
            texts.mapInArrow(lambda batches: index.value.scan(batches), _LEAK_SCHEMA)
        )
        index.destroy()
        return leaks

    return reduce(DataFrame.unionByName, map(scan_shard, range(num_shards)))


def contamination_report(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-overlap item for each row.

    Ties are broken by the lowest item id. Null and empty texts are never flagged, and nothing is
    flagged if ``items`` is empty. Duplicate documents get the same result, duplicate items count
    once, ids may be null, and extra columns are ignored.
    """
    best_match = min_by(
        struct("item_id", *_METRIC_COLUMNS), struct(-col("overlap"), "item_id")
    )
    leaks = find_leaks(docs, items, config).distinct()
    summary = leaks.groupBy("doc").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select(document_key(docs).alias("doc"))
        .join(summary, "doc", "left")
        .select(
            col("doc.id").alias("doc_id"),
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`contamination_report`, preserving the input columns."""
    leaks = find_leaks(docs, items, config)
    return docs.join(leaks, document_key(docs) == leaks["doc"], "left_anti")


class _ItemIndex:
    """BM25 index of items with their word hashes. Long items are chunked to fit in a passage."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._items = []
        self._item_of_entry = []
        questions = _iter_word_hashes(items["question"])
        answers = _iter_word_hashes(items["answer"])
        entries = []
        for item in zip(items["item_id"].to_pylist(), questions, answers):
            words = np.concatenate(item[1:])
            if len(words) >= max(config.min_words, 2):
                terms = ngram_hashes(words, 2)
                chunks = np.array_split(terms, math.ceil(len(terms) / config.stride))
                entries += chunks
                self._item_of_entry += [len(self._items)] * len(chunks)
                self._items.append(item)
        entry_ids = np.repeat(
            np.arange(len(entries)), [len(entry) for entry in entries]
        )
        self._index = Bm25Index(entry_ids, np.concatenate(entries)) if entries else None

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified leaks found in batches with ``doc`` and UTF-8 ``text`` columns."""
        for batch in batches:
            chunks = (
                iter_chunk_slices(batch["text"], CHUNK_BYTES) if self._index else []
            )
            leaks = [
                (chunk.start + doc_idx, *leak)
                for chunk in chunks
                for doc_idx, *leak in self._leaks(*word_hashes(batch["text"][chunk]))
            ]
            if leaks:
                row_indices, item_ids, *metrics = zip(*leaks)
                columns = [
                    batch["doc"].take(list(row_indices)),
                    pa.array(item_ids, pa.int64()),
                ]
                columns += [pa.array(values, pa.float64()) for values in metrics]
                yield pa.record_batch(columns, ["doc", "item_id", *_METRIC_COLUMNS])
        release_memory()

    def _leaks(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        stride = self._search.stride
        positions, terms = self._index.known_terms(ngram_hashes(words, 2))
        doc_indices = np.searchsorted(bounds, positions, "right") - 1
        in_doc = positions + 1 < bounds[doc_indices + 1]
        positions, terms, offsets = (
            positions[in_doc],
            terms[in_doc],
            (positions - bounds[doc_indices])[in_doc],
        )
        # Passages are keyed by start position. They overlap, so most terms belong to two.
        passage_starts = positions - offsets % stride
        has_previous = offsets >= stride
        queries = np.append(passage_starts, passage_starts[has_previous] - stride)
        candidates = defaultdict(list)
        hits = self._index.search(
            queries, np.append(terms, terms[has_previous]), self._search.min_bm25
        )
        for start, entry, score in hits:
            doc_idx = int(np.searchsorted(bounds, start, "right")) - 1
            candidates[doc_idx, self._item_of_entry[entry]].append(
                (start - bounds[doc_idx], score)
            )
        for (doc_idx, item_idx), passages in candidates.items():
            item_id, question, answer = self._items[item_idx]
            starts, scores = zip(*passages)
            doc_words = words[bounds[doc_idx] : bounds[doc_idx + 1]]
            if overlaps := self._verify(doc_words, set(starts), question, answer):
                yield doc_idx, item_id, min(max(scores), 1.0), *overlaps

    def _verify(
        self,
        words: np.ndarray,
        starts: set[int],
        question: np.ndarray,
        answer: np.ndarray,
    ) -> tuple | None:
        """Return the item, question and answer overlaps of the best qualifying passage, or None."""
        config = self._search
        parts = (question, answer)
        item_length = len(question) + len(answer)
        verified = []
        for start in starts:
            window = words[
                max(start - item_length, 0) : start + 2 * config.stride + item_length
            ]
            covered_counts = [
                _count_covered_words(part, window, config.run_words) for part in parts
            ]
            part_overlaps = [
                n / len(part) if len(part) else None
                for n, part in zip(covered_counts, parts)
            ]
            overlaps = [
                sum(covered_counts) / item_length,
                *(part_overlaps if config.require_answer else []),
            ]
            if all(
                overlap is None or overlap >= config.min_overlap for overlap in overlaps
            ):
                verified.append((overlaps[0], *part_overlaps))
        return max(verified, default=None)


def _iter_word_hashes(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    texts = texts.combine_chunks()
    for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
        words, bounds = word_hashes(texts[chunk])
        yield from np.split(words, bounds[1:-1])


def _count_covered_words(
    item_words: np.ndarray, doc_words: np.ndarray, ngram_size: int
) -> int:
    """Count item words covered by n-grams in ``doc_words``. A short item is a single n-gram."""
    if not len(item_words):
        return 0
    ngram_size = min(ngram_size, len(item_words))
    matches = np.isin(
        ngram_hashes(item_words, ngram_size), ngram_hashes(doc_words, ngram_size)
    )
    return int(np.count_nonzero(np.convolve(matches, np.ones(ngram_size))))
