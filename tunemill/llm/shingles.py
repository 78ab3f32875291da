"""Vectorized word shingling, with each text's shingle set represented as sorted 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tunemill.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of the non-null texts, sorted within each text, and the count per text.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with at least one word but fewer than
    ``n_words`` yields a single shingle.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    token_ids = tokens.indices.to_numpy()
    is_word = (byte_lengths(tokens.dictionary) > 0)[token_ids]
    word_counts = np.bincount(
        pc.list_parent_indices(token_lists).to_numpy()[is_word], minlength=len(texts)
    )

    # Zero padding between texts completes the shingle of a text with fewer than n_words words.
    padded_offsets = lengths_to_offsets(word_counts + n_words)
    word_hashes = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = pd.util.hash_array(
        vocabulary, categorize=False
    )[token_ids[is_word]]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(n_words):
        window_hashes ^= word_hashes[shift : shift + len(window_hashes)]
        window_hashes *= _MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)

    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], n_shingles)].view(
        np.int64
    )
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][word_counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])
