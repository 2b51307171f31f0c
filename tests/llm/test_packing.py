"""Tests that packing emits each token exactly once and fills sequences as tightly as brute force."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelflake.llm import tokens
from shelflake.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_sequences,
    tokenize_into_pieces,
)
from tests.llm.corpus import TOKENIZER_FILE, documents, generate_text

TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
TOKENIZER_JSON = Path(TOKENIZER_FILE).read_text(encoding="utf-8")
FRAGMENTS = [*"  \n\t\xa0\u2003\u3000\x85\x1ca1.é語😀«", "'s", " the", "<|endoftext|>"]


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode(encoder, texts):
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_caching_encoder_matches_tokenizer(texts):
    encoder = tokens.encoder_for(TOKENIZER_JSON)
    assert isinstance(encoder, tokens.WordCachingEncoder)
    assert encode(encoder, texts) == [encode_text(text) for text in texts]


def test_encoder_matches_tokenizer_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 1000)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert encode(tokens.encoder_for(TOKENIZER_JSON), [text]) == [encode_text(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = (
        Path(TOKENIZER_FILE).with_name("word_bpe_49k.json").read_text(encoding="utf-8")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode(tokens.encoder_for(tokenizer_json), ["Two  Words"]) == [expected]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_sequence_has_minimal_padding(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_sequences(Counter(lengths), 30):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = (
            longest + sum(subset)
            for n in range(10)
            for subset in combinations(others, n)
        )
        assert sum(pattern.elements()) == max(total for total in sums if total <= 30)
        for _ in range(repeats):
            assert pattern <= remaining
            remaining -= pattern
    assert not remaining


def test_plan_size_does_not_grow_with_corpus_size():
    counts = {length: 10**12 // length for length in range(1, 257)}
    assert len(list(plan_sequences(counts, 256))) < 3 * 256
    with pytest.raises(ValueError):
        list(plan_sequences({257: 1}, 256))


def test_sequences_contain_each_token_exactly_once(spark):
    rows = [(n, generate_text(n, n * 7 % 90)) for n in range(200)]
    rows += [(200, None), (201, ""), (202, generate_text(202, 40_000)), (None, "no id")]
    rows += [(203, "the same row")] * 2 + [
        (1000 + n, "one of many") for n in range(1200)
    ]
    pieces_df = tokenize_into_pieces(documents(spark, rows), capacity=128)
    packed_df = pack_pieces(pieces_df, 128).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert {len(row.ids) for row in sequences.values()} == {4 * 128}

    pieces_by_doc = defaultdict(list)
    next_offsets = Counter()
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == next_offsets[piece.sequence_id]
        next_offsets[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        pieces_by_doc[piece.doc_id].append(
            (piece.start, ids.tolist(), piece.doc_tokens)
        )
    for (doc_id, text), copies in Counter(rows).items():
        expected = [*encode_text(text), 1]
        assert [
            i for _, ids, _ in sorted(pieces_by_doc[doc_id]) for i in ids
        ] == expected * copies
        assert {size for _, _, size in pieces_by_doc[doc_id]} == {len(expected)}
    assert len(sequences) <= next_offsets.total() // 128 + 2

    repacked_df = pack_pieces(pieces_df.repartition(5), 128)
    assert Counter(repacked_df.drop("ids").collect()) == Counter(
        packed_df.drop("ids").collect()
    )
    packed_df.unpersist()


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []
