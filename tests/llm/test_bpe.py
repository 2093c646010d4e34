"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aidsift.llm import queries
from aidsift.llm.bpe import Vocabulary, read_ranks
from aidsift.llm.pretokens import SPLIT_PATTERN, build_char_class_table, split_pretokens
from aidsift.llm.rank_queue import RankQueue
from tests.llm.support import create_documents_df, generate_text, read_column

CHARACTER_CLASSES = build_char_class_table()
TEXT_FRAGMENTS = [
    *"'''   stmdSé1٣½!\n\t\r\x1c\x85\u00a0\u3000日😀\u0301\x00",
    "re",
    "ve",
    "ll",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


def build_tiktoken_encoding(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    return build_tiktoken_encoding(
        read_ranks(f"{os.environ['TOKENIZER_DIR']}/{queries.RANK_FILE}")
    ).encode_ordinary


def test_query_matches_tiktoken(spark, medium_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    docs = sorted(read_column(medium_dir, "documents", "doc_id", "text").items())
    assert sorted(queries.byte_bpe(spark, medium_dir).collect()) == [
        build_expected_row(*doc) for doc in docs
    ]


def test_edge_cases_match_tiktoken_and_round_trip(spark, expected_ids):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 999 + "x",
        "".join(TEXT_FRAGMENTS),
    ]
    texts += [
        generate_text(1, 4000).replace(" ", ""),
        generate_text(2, 50_000),
        "it's",
        "it's",
    ]
    tokenizer = queries.load_multilingual_tokenizer(spark)
    columns = {"n_tokens": tokenizer.count("text"), "key": tokenizer.encode("text")}
    encoded_df = create_documents_df(
        spark, [(None, text) for text in texts]
    ).withColumns(columns)
    rows = encoded_df.withColumn("decoded", tokenizer.decode("key")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.key == expected_ids(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(row.key), (row.text or "").encode())
    assert create_documents_df(spark, []).withColumns(columns).collect() == []


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_pretokenization_matches_split_pattern(texts):
    pretokens, counts = split_pretokens(pa.array(texts), CHARACTER_CLASSES)
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [pretoken.decode() for pretoken in pretokens.to_pylist()] == sum(
        expected, []
    )
    assert counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize("seed", range(6))
def test_merge_order_matches_tiktoken_with_non_monotonic_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 45)
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(100)]
    actual = Vocabulary.of(tokens).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(build_tiktoken_encoding(tokens).encode_ordinary, texts))


def test_rank_queue_pops_in_order_across_bitmap_words():
    ranks = np.array([49_999, 64, 0, 4096, 63, 64, 4095])
    queue = RankQueue(50_000)
    queue.push(ranks, np.arange(len(ranks)))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(6))
    ]
    assert popped == [
        (0, [2]),
        (63, [4]),
        (64, [1, 5]),
        (4095, [6]),
        (4096, [3]),
        (49_999, [0]),
    ]
    assert not queue
