"""Tests for sequence packing: exact token ID round trips, and bin counts versus sequential best-fit decreasing."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchtally.llm import tokens
from branchtally.llm.best_fit import best_fit
from branchtally.llm.packing import (
    assemble_sequences,
    pack_chunks,
    tokenize_into_chunks,
)
from branchtally.llm.queries import best_fit_packing
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_prose,
    write_documents,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def read_tokenizer_definition(name: str = tokens.DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(read_tokenizer_definition())


def encode_texts(encoder: tokens.Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


_FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0\x85\u2003\u3000'sa1.é中🌿", "  ", " the", "'ll", "<|endoftext|>"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_FRAGMENTS | st.text(max_size=2), max_size=12).map("".join), max_size=6
    )
)
def test_cached_encoding_matches_tokenizer(encoder, encode, texts):
    assert encode_texts(encoder, texts) == [encode(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    for seed in (1, 2, 1):
        assert encode_texts(encoder, [generate_prose(seed, 700)]) == [
            encode(generate_prose(seed, 700))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_encoder = tokens.Encoder(read_tokenizer_definition("word_bpe_49k.json"))
    expected = word_bpe_encoder.tokenizer.encode(
        "Two  Words", add_special_tokens=False
    ).ids
    assert encode_texts(word_bpe_encoder, ["Two  Words", ""]) == [expected, []]


def assert_gapless(placements: list[tuple], capacity: int) -> int:
    """Assert that (bin, offset, size) rows are contiguous and within capacity, and return the number of bins."""
    bin_sizes = defaultdict(int)
    for bin_id, offset, size in sorted(placements):
        assert offset == bin_sizes[bin_id]
        bin_sizes[bin_id] += size
    assert max(bin_sizes.values()) <= capacity
    return len(bin_sizes)


def test_chunks_cover_every_document_and_sequences_have_no_gaps(
    spark, encode, tmp_path
):
    rows = [
        *[(size, generate_prose(size, 9 * size)) for size in range(90)],
        (100, " a" * 1023),
        (101, " a" * 1024),
        *EDGE_CASE_ROWS,
    ]
    actual = best_fit_packing(spark, write_documents(tmp_path, rows)).collect()
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 2], "<u4")
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        chunks = enumerate(zip([0, *ends], ends))
        expected += [
            (doc_id, index, start, end - start, zlib.crc32(token_ids[start:end]))
            for index, (start, end) in chunks
        ]
    assert_same_rows([row[:5] for row in actual], expected)
    num_bins = assert_gapless(
        [(row.sequence_id, row.offset, row.length) for row in actual], 1024
    )
    assert num_bins <= count_sequential_bins([row.length for row in actual], 1024) + 1


def count_sequential_bins(sizes: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_space, size)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - size,
        )
    return len(free_space)


@pytest.mark.parametrize(
    "sizes",
    [
        random.Random(1).choices(range(1, 101), k=2000) + [35] * 1000,
        [1] * 3000 + [60] * 5,
    ],
    ids=["one size has a third", "tiny items"],
)
def test_distributed_bin_count_is_close_to_sequential_best_fit(spark, settings, sizes):
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    ):
        placements = collect_tuples(
            best_fit(
                create_df(spark, list(enumerate(sizes)), "id long, size long"), 100
            )
        )
    assert sorted(item_id for item_id, _, _ in placements) == list(range(len(sizes)))
    num_bins = assert_gapless(
        [(bin_id, offset, sizes[item_id]) for item_id, bin_id, offset in placements],
        100,
    )
    assert num_bins <= 1.005 * count_sequential_bins(sizes, 100)


@pytest.mark.parametrize("size", [None, 0, 101])
def test_best_fit_rejects_invalid_sizes(spark, size):
    with pytest.raises(ValueError, match="between 1 and 100"):
        best_fit(create_df(spark, [(1, 5), (2, size)], "id long, size long"), 100)


def test_assembled_sequences_contain_document_tokens(spark, encode):
    rows = [
        (1, "one two three four"),
        (2, "five six"),
        (2, "five six"),
        (3, "seven eight nine ten"),
    ]
    sequences = assemble_sequences(
        pack_chunks(
            tokenize_into_chunks(create_documents_df(spark, rows), capacity=8),
            capacity=8,
        )
    ).collect()
    assert sorted(row.doc_ids for row in sequences) == [[1, 2], [3, 2]]
    for row in sequences:
        expected = [
            token
            for doc_id in row.doc_ids
            for token in (*encode(dict(rows)[doc_id]), 2)
        ]
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) == (
            expected,
            [0, 5],
        )
