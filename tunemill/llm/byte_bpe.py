"""Byte-level BPE encoding and decoding, implemented as SQL run by an embedded DuckDB in each partition.

Text is pre-tokenized into words with a regex. Each word not yet in the task's cache is expanded to one row per byte,
and a recursive query joins these rows to the merge table and merges the word's leftmost lowest-rank pair until no
mergeable pair remains. Decoding looks up the ids and concatenates their bytes in order. Neither requires a shuffle.

Each merge takes one iteration, so long words are encoded in chunks with the same query, and the tokens around the
chunk boundaries are then re-encoded.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, islice, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.arrays import (
    byte_lengths,
    get_data_buffer,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_chunk_slices,
)
from tunemill.llm.columns import unique_column_name, sanitized_text
from tunemill.llm.sharing import broadcast_model

# Pre-tokenization regex of the GPT-2 family of vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row is one token of a word, spanning bytes [start, stop) and followed by next_token. A merged token's id is
# also its merge rank. A merge extends the pair's right row to cover both tokens and drops the left row.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, stop, token, next_token, false AS settled FROM byte_rows
    UNION ALL (
        WITH unsettled AS (SELECT * FROM state WHERE NOT settled),
        lowest AS (
            SELECT word, min((merged::BIGINT << 40) | (start::BIGINT << 12) | (stop - start)) AS choice
            FROM unsettled JOIN merges USING (token, next_token)
            GROUP BY word
        ),
        chosen AS (
            SELECT word, (choice >> 40)::INTEGER AS merged, ((choice >> 12) & 268435455)::INTEGER AS pair_start,
                   pair_start + (choice & 4095)::INTEGER AS seam
            FROM lowest
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, merged, token),
               if(stop = pair_start, merged, next_token), merged IS NULL
        FROM unsettled LEFT JOIN chosen USING (word)
        WHERE start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM state WHERE settled ORDER BY start
"""

CONCATENATE_TOKENS_SQL = """
SELECT line, unhex(string_agg(hex, '' ORDER BY place)) AS decoded, count(*) AS n_known
FROM id_rows JOIN spellings USING (token)
GROUP BY line
"""

# Neither the chunk size nor the initial token window on each side of a chunk boundary affects the output.
_CHUNK_BYTES = 64
_BOUNDARY_TOKENS = 4
_TEXT_BYTES_AT_ONCE = 4 * 2**20
_ROWS_AT_ONCE = 2**19
_REMEMBERED_WORDS = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's ``tokens`` (bytes, id), ``merges`` (token, next_token, merged) and pre-tokenization regex."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = GPT2_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary where two tokens merge if their concatenation is a token, whose id is the merge rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        return cls(
            pa.table(
                {
                    "bytes": pa.array(list(ranks), pa.binary()),
                    "id": pa.array(ranks.values(), pa.int32()),
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["token", "next_token", "merged"],
            ),
            pattern,
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = GPT2_PATTERN) -> Vocabulary:
        """Read a local rank file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` column into ``token_ids``. Special-token strings are treated as ordinary text.

    Null or empty text produces no tokens. Rows are encoded independently, so duplicate rows and nulls in other columns
    pass through, and an empty input gives an empty output. An existing ``token_ids`` column is replaced. Runtime is
    linear in text length and, with a trained vocabulary, in word length.
    """
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(get_vocabulary())) as codec:
            for texts in batches:
                yield from codec.encode(texts)

    return docs.withColumn("token_ids", encode_udf(sanitized_text()))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing ``decoded``; null for a null array or a null or unknown id."""
    get_vocabulary = broadcast_model(rows.sparkSession, vocabulary)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(get_vocabulary())) as codec:
            yield from map(codec.decode, batches)

    return rows.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    @F.arrow_udf("token_ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(get_vocabulary())) as codec:
            for texts in batches:
                for ids in codec.encode(texts):
                    yield pa.StructArray.from_arrays(
                        [ids, codec.decode(ids)], ["token_ids", "decoded"]
                    )

    temp_col = unique_column_name(docs, "both_ways")
    fields = {field: F.col(temp_col)[field] for field in ("token_ids", "decoded")}
    return (
        docs.withColumn(temp_col, round_trip_udf(sanitized_text()))
        .withColumns(fields)
        .drop(temp_col)
    )


class Codec:
    """Per-task BPE codec with an in-memory DuckDB connection and a cache of recently encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = regex.compile(vocabulary.pattern).findall
        self._token_bytes = vocabulary.tokens["bytes"].combine_chunks()
        self._token_ids = vocabulary.tokens["id"].to_numpy()
        single_bytes = pa.array([bytes([byte]) for byte in range(256)], pa.binary())
        self._byte_ids = self._token_ids[
            pc.index_in(single_bytes, self._token_bytes).to_numpy()
        ]
        self._sql = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._sql.register("given_merges", vocabulary.merges)
        self._sql.register("given_tokens", vocabulary.tokens)
        self._sql.execute("CREATE TABLE merges AS FROM given_merges")
        self._sql.execute(
            "CREATE TABLE spellings AS SELECT id AS token, hex(bytes) AS hex FROM given_tokens"
        )
        self._forget_words()

    def close(self) -> None:
        """Close the DuckDB connection."""
        self._sql.close()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of non-null strings, one batch of rows at a time."""
        for batch_slice in iter_chunk_slices(byte_lengths(texts), _TEXT_BYTES_AT_ONCE):
            if (
                len(self._numbers) > _REMEMBERED_WORDS
                or self._encodings.nbytes > 64 * _REMEMBERED_WORDS
            ):
                self._forget_words()
            get_word_id = self._numbers.__getitem__
            word_ids = [
                np.fromiter(map(get_word_id, self._split(text)), np.int32)
                for text in texts[batch_slice].to_pylist()
            ]
            uncached_words = pa.array(
                list(islice(self._numbers, len(self._encodings), None)), pa.string()
            ).cast(pa.binary())
            self._encodings = pa.concat_arrays(
                [self._encodings, self._encode_words(uncached_words)]
            )
            word_tokens = self._encodings.take(np.concatenate(word_ids))
            yield to_list_array(
                word_tokens.offsets.to_numpy()[
                    lengths_to_offsets([len(row) for row in word_ids])
                ],
                word_tokens.values,
            )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        decoded = [b"" if ids.is_valid and not len(ids) else None for ids in id_lists]
        for batch_slice in iter_chunk_slices(lengths, _ROWS_AT_ONCE):
            ids = id_lists[batch_slice].flatten()
            row_indices = (
                lengths_to_parent_indices(lengths[batch_slice]) + batch_slice.start
            ).astype(np.int32)
            id_rows = pa.table(
                {
                    "line": row_indices,
                    "place": np.arange(len(ids), dtype=np.int32),
                    "token": ids,
                }
            )
            for row in self._run(CONCATENATE_TOKENS_SQL, id_rows=id_rows).to_pylist():
                if row["n_known"] == lengths[row["line"]]:
                    decoded[row["line"]] = row["decoded"]
        return pa.array(decoded, pa.binary())

    def _forget_words(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._encodings = pa.array([], pa.list_(pa.int32()))

    def _run(self, query: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._sql.register(name, table)
        return self._sql.sql(query).to_arrow_table()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words by direct lookup if they are in the vocabulary, otherwise with the recursive merge query."""
        vocab_indices = pc.index_in(words, self._token_bytes).fill_null(-1).to_numpy()
        lengths = byte_lengths(words)
        known_indices = np.flatnonzero(vocab_indices >= 0)
        short_indices = np.flatnonzero((vocab_indices < 0) & (lengths <= _CHUNK_BYTES))
        long_indices = np.flatnonzero((vocab_indices < 0) & (lengths > _CHUNK_BYTES))
        encodings = [
            to_list_array(
                np.arange(len(known_indices) + 1),
                self._token_ids[vocab_indices[known_indices]],
            ),
            *self._contract(words.take(short_indices)),
            self._contract_in_pieces(words.take(long_indices).to_pylist()),
        ]
        return pa.concat_arrays(encodings).take(
            np.argsort(np.concatenate([known_indices, short_indices, long_indices]))
        )

    @cached_property
    def _spellings(self) -> dict[int, bytes]:
        return dict(zip(self._token_ids.tolist(), self._token_bytes.to_pylist()))

    def _contract_in_pieces(self, words: list[bytes]) -> pa.ListArray:
        """Encode long words in chunks, with one query for all chunks and another for all chunk boundaries.

        Only boundaries that remain unresolved need further queries.
        """
        cache: dict[bytes, list[int]] = {}

        def populate_cache(segments: Iterable[bytes]) -> None:
            if uncached := list(
                {segment for segment in segments if segment not in cache}
            ):
                encodings = (
                    batch.to_pylist()
                    for batch in self._contract(pa.array(uncached, pa.binary()))
                )
                cache.update(zip(uncached, chain.from_iterable(encodings)))

        def decode_tokens(tokens: list[int]) -> bytes:
            return b"".join(self._spellings[token] for token in tokens)

        def reencode(tokens: list[int]) -> list[int]:
            populate_cache([segment := decode_tokens(tokens)])
            return cache[segment]

        word_chunks = [
            [
                word[start : start + _CHUNK_BYTES]
                for start in range(0, len(word), _CHUNK_BYTES)
            ]
            for word in words
        ]
        populate_cache(chain.from_iterable(word_chunks))
        adjacent_chunks = {pair for chunks in word_chunks for pair in pairwise(chunks)}
        populate_cache(
            decode_tokens(
                cache[left][-_BOUNDARY_TOKENS:] + cache[right][:_BOUNDARY_TOKENS]
            )
            for left, right in adjacent_chunks
        )
        return pa.array(
            [
                _merge_chunk_encodings(map(cache.get, chunks), reencode)
                for chunks in word_chunks
            ],
            pa.list_(pa.int32()),
        )

    def _contract(self, words: pa.Array) -> Iterator[pa.ListArray]:
        return (
            self._merge(words[batch_slice])
            for batch_slice in iter_chunk_slices(byte_lengths(words), _ROWS_AT_ONCE)
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = byte_lengths(words)
        tokens = self._byte_ids[get_data_buffer(words)]
        next_tokens = np.roll(tokens, -1)
        starts = np.arange(len(tokens), dtype=np.int32)
        next_tokens[np.cumsum(lengths) - 1] = -1
        byte_rows = pa.table(
            [
                lengths_to_parent_indices(lengths).astype(np.int32),
                starts,
                starts + 1,
                tokens,
                next_tokens,
            ],
            ["word", "start", "stop", "token", "next_token"],
        )
        merged = self._run(MERGE_LEFTMOST_PAIR_SQL, byte_rows=byte_rows)
        return to_list_array(
            lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
            merged["token"].combine_chunks(),
        )


def _merge_chunk_encodings(
    pieces: Iterator[list[int]], reencode: Callable[[list[int]], list[int]]
) -> list[int]:
    """Combine ``pieces``, the encodings of a word's consecutive chunks, into the encoding of the whole word.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own
    bytes: the first merge across a token boundary would also occur for that pair in isolation. This holds for any
    ranks. So a window around each chunk boundary is re-encoded, doubling in size until its first and last tokens
    are unchanged.
    """
    tokens = list(next(pieces))
    for chunk in pieces:
        radius = _BOUNDARY_TOKENS
        while True:
            reencoded = reencode(window := tokens[-radius:] + chunk[:radius])
            if (radius >= len(tokens) or reencoded[0] == window[0]) and (
                radius >= len(chunk) or reencoded[-1] == window[-1]
            ):
                break
            radius *= 2
        tokens[-radius:] = reencoded + chunk[radius:]
    return tokens
