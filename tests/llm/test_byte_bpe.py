"""Tests for the SQL BPE tokenizer: parity with tiktoken and encode/decode round trips."""

import functools
import hashlib
import random
import string
import time
import unicodedata
from contextlib import closing
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)
from tunemill.llm import byte_bpe, jobs
from tunemill.llm.byte_bpe import Codec, Vocabulary

cached_vocabulary = functools.cache(jobs.vocabulary)


@functools.cache
def library():
    ranks = dict(zip(*cached_vocabulary().tokens.to_pydict().values()))
    return tiktoken.Encoding(
        "ranks", pat_str=byte_bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_reference_encoding(texts):
    with closing(Codec(cached_vocabulary())) as codec:
        ids = pa.concat_arrays(list(codec.encode(pa.array(texts))))
        mismatches = [
            text[:50]
            for text, actual in zip(texts, ids.to_pylist())
            if actual != library().encode_ordinary(text)
        ]
        assert not mismatches
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_mixed_scripts_and_whitespace_match_tiktoken():
    rng = random.Random(0)
    parts = [
        *"aaeinst  '\n\r\t\x00\x1c\x85\u00a0\u2028\u30001²٣é日😀\u0301!.",
        "'ll",
        "'S",
        "<|endoftext|>",
        "ing",
    ]
    assert_matches_reference_encoding(
        ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3_000)]
    )


def test_unicode_categories_match_tiktoken():
    assigned_chars = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    )
    assert_matches_reference_encoding(
        [f"{character}'s \n\n{character}" for character in list(assigned_chars)[::7]]
    )


def test_long_words_with_overlapping_pairs():
    rng = random.Random(1)
    runs = [
        "a" * 100_001,
        " " * 999 + "x",
        "!" * 300 + " " + "!" * 301,
        "ab" * 400,
        "0" * 777,
        "日" * 200,
        "=" * 256,
    ]
    random_strings = [
        "".join(rng.choices(letters, k=400))
        for letters in ("ab", "eeeno", string.ascii_lowercase)
    ]
    assert_matches_reference_encoding(runs + random_strings)


def test_long_random_word_and_offset_runs_encode_within_time_limit():
    word = "".join(random.Random(3).choices(string.ascii_letters, k=60_000))
    start = time.thread_time()
    assert_matches_reference_encoding([word, " b" + "a" * 60_000, "#" + "-" * 20_001])
    assert time.thread_time() - start < 15


@pytest.mark.parametrize("seed", range(4))
def test_non_monotonic_merge_ranks_match_tiktoken_across_word_lengths(seed):
    rng = random.Random(seed)
    candidates = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("ab", repeat=length)
    ]
    merges = rng.sample(candidates, 16) if seed else ["aba", "ab"]
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + i for i, token in enumerate(merges)
    }
    reference = tiktoken.Encoding(
        "odd", pat_str=byte_bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["ab" * n for n in (5, 32, 33, 128, 129)] + [
        "".join(rng.choices("ab", k=n)) for n in (64, 65, 300, 900)
    ]
    with closing(Codec(Vocabulary.from_ranks(ranks))) as codec:
        assert next(codec.encode(pa.array(texts))).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )


def test_results_do_not_depend_on_batch_or_cache_size(monkeypatch):
    for name in ("_TEXT_BYTES_AT_ONCE", "_ROWS_AT_ONCE", "_REMEMBERED_WORDS"):
        monkeypatch.setattr(byte_bpe, name, 300)
    rng = random.Random(2)
    assert_matches_reference_encoding(
        [prose(rng, rng.randint(0, 40)) for _ in range(30)]
    )


def test_sample_token_digests_match_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library().encode_ordinary(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "many words " * 300_000),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    actual = byte_bpe.decode(
        byte_bpe.encode(docs_df, cached_vocabulary()), cached_vocabulary()
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.decoded.decode()) for row in actual],
        [(n, text or "") for n, text in rows],
    )
    assert byte_bpe.round_trip(
        make_documents_df(spark, []), cached_vocabulary()
    ).isEmpty()


def test_lists_with_unknown_ids_decode_to_null():
    with closing(Codec(cached_vocabulary())) as codec:
        token_ids = pa.array(
            [[64], None, [], [64, 10**6], [None], [65, 64]], pa.list_(pa.int32())
        )
        assert codec.decode(token_ids).to_pylist() == [
            b"a",
            None,
            b"",
            None,
            None,
            b"ba",
        ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
