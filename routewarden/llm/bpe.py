"""Byte-level BPE encoding and decoding with a pair occurrence index.

Instead of merging word by word, each task concatenates the distinct pre-tokens of its rows and
indexes the positions of every mergeable pair. Merges are applied in ascending rank order,
vectorized over all occurrences of a pair. A merge updates the index only for adjacent pairs.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from routewarden.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    slice_by_size,
    slice_text_batches,
)
from routewarden.llm.columns import pack_row, to_valid_utf8, unpack_row
from routewarden.llm.pretokens import split_pretokens
from routewarden.llm.vocabulary import NO_MERGE, Vocabulary

_TOMBSTONE = -1
_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 18
_PACKED_ID_DTYPE = np.dtype("<u4")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, as_bytes: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` into ``token_ids``, replacing that column if it exists.

    The IDs are an array or, with ``as_bytes``, packed little-endian 32-bit integers as used in
    training shards. Special tokens in the text map to their own IDs, but none are added. Null or
    empty text yields no IDs. Rows are encoded independently without a shuffle, so duplicate rows
    are preserved.
    """

    @arrow_udf(_ids_type(as_bytes))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, _BYTES_PER_BATCH):
            yield _encode_batch(texts, vocabulary, as_bytes)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the column.
    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(to_valid_utf8("text"))
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or binary ``token_ids`` into ``decoded``, replacing that column if it exists.

    Null and unknown IDs produce no text, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield _decode_batch(token_ids, vocabulary)

    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, as_bytes: bool = False
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    @arrow_udf(f"token_ids {_ids_type(as_bytes)}, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, _BYTES_PER_BATCH):
            token_ids = _encode_batch(texts, vocabulary, as_bytes)
            columns = [token_ids, _decode_batch(token_ids, vocabulary)]
            yield pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    result = pack_row(
        docs, round_trip_udf.asNondeterministic()(to_valid_utf8("text")).alias("both")
    )
    return unpack_row(
        result, token_ids=col("both.token_ids"), decoded=col("both.decoded")
    )


def merge_pairs(pretokens: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply the BPE merges and return the token IDs of each pre-token."""
    data, offsets = flatten_bytes(pretokens)
    symbols = vocabulary.byte_ids[data]
    for special_token, token_id in vocabulary.special_ids.items():
        for row in pc.indices_nonzero(pc.equal(pretokens, special_token)).to_pylist():
            symbols[offsets[row] : offsets[row + 1]] = _TOMBSTONE
            symbols[offsets[row]] = token_id
    symbols = _PairIndex(symbols, offsets, vocabulary).merge_all()
    live_positions = np.flatnonzero(symbols != _TOMBSTONE)
    return unflatten_lists(
        symbols[live_positions], live_positions.searchsorted(offsets)
    )


def _ids_type(as_bytes: bool) -> str:
    return "binary" if as_bytes else "array<int>"


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary, as_bytes: bool) -> pa.Array:
    pretokens, text_offsets = split_pretokens(texts, vocabulary.special_ids)
    ids, offsets = flatten_lists(
        merge_pairs(pretokens.dictionary, vocabulary).take(pretokens.indices)
    )
    if as_bytes:
        return unflatten_bytes(
            ids.astype(_PACKED_ID_DTYPE),
            offsets[text_offsets] * _PACKED_ID_DTYPE.itemsize,
        )
    return unflatten_lists(ids, offsets[text_offsets])


def _decode_batch(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.StringArray:
    if not isinstance(token_ids, pa.ListArray):
        data, offsets = flatten_bytes(token_ids)
        token_ids = unflatten_lists(
            data.view(_PACKED_ID_DTYPE), offsets // _PACKED_ID_DTYPE.itemsize
        )
    unknown_id = len(vocabulary.pieces)
    pieces = pa.concat_arrays([vocabulary.pieces, pa.array([b""])])
    texts = []
    for chunk in slice_by_size(token_ids, np.diff(token_ids.offsets), _IDS_PER_BATCH):
        ids = chunk.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = flatten_bytes(pieces.take(ids))
        text_bytes = unflatten_bytes(
            data, offsets[lengths_to_offsets(np.diff(chunk.offsets))]
        )
        texts += [text.decode(errors="replace") for text in text_bytes.to_pylist()]
    return pa.array(texts, pa.string())


class _PairIndex:
    """Doubly linked lists of symbols, with an index from merge rank to pair positions.

    Uses lazy deletion: positions invalidated by a merge stay in the index and are skipped when
    their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self.vocabulary = vocabulary
        self.nowhere = len(symbols)
        self.symbols = np.append(symbols, np.int32(_TOMBSTONE))
        positions = np.arange(len(self.symbols))
        self.following = positions + 1
        self.preceding = positions - 1
        self.following[offsets[1:] - 1] = self.preceding[offsets[:-1]] = self.nowhere
        self.rank_at = np.full(len(self.symbols), NO_MERGE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> np.ndarray:
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(positions), rank)
        return self.symbols[:-1]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.following[positions]
        self.symbols[positions] = self.vocabulary.merged[rank]
        self.symbols[right_positions], self.rank_at[right_positions] = (
            _TOMBSTONE,
            NO_MERGE,
        )
        self.following[positions] = successors = self.following[right_positions]
        self.preceding[successors] = positions
        predecessors = self.preceding[positions]
        predecessors = predecessors[
            (predecessors != self.nowhere) & (self.rank_at[predecessors] != rank)
        ]
        self._enter(np.concatenate([predecessors, positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlaps in runs of a repeated symbol, keeping every other pair from the left."""
        if self.symbols[positions[0]] != self.symbols[self.following[positions[0]]]:
            return positions
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        """Index each position by the merge rank of the pair that currently starts there."""
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        self.rank_at[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        boundaries = [
            0,
            *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(),
            len(positions),
        ]
        for start, stop in pairwise(boundaries if len(positions) else []):
            rank = int(ranks[start])
            if rank != NO_MERGE:
                if rank not in self.positions:
                    heapq.heappush(self.active_ranks, rank)
                self.positions.setdefault(rank, []).append(positions[start:stop])
