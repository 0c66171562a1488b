"""Byte-level BPE over a corpus: encode, decode and edit tokenized documents, all without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from flowprep.functions.names import quoted
from flowprep.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_lists,
    to_list_array,
    batch_slices,
)
from flowprep.llm.prefix_table import PrefixTable, Vocabulary
from flowprep.llm.segments import (
    CHUNK_BYTES,
    SegmentEncoder,
    read_vocabulary,
    word_cuts,
)
from flowprep.llm.texts import Fields, with_text_fields
from flowprep.runtime import ship_package

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_BATCH = 1 << 20

# The segment cache is smaller than for other encoders because each worker also caches token pairs.
_SEGMENT_BYTES = 96 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec for a vocabulary in ``.tiktoken`` rank format, without special tokens. Token ids match tiktoken's."""

    ranks: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        return cls(read_vocabulary(path))

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` array column, empty for null or empty text. Runs in linear time even on very long words."""

        def encode_batch(texts: pa.Array) -> Fields:
            return {"ids": to_list_array(*_get_worker_codec(self.ranks).encode(texts))}

        return with_text_fields(
            docs, text_col, encode_batch, "ids array<int>", CHUNK_BYTES
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a binary ``decoded`` column. Null arrays are treated as empty, and unknown ids raise an error."""
        ship_package(df.sparkSession)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            chunks = [pa.array([], pa.binary())]
            for batch_slice in batch_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                ids, offsets = flatten_lists(id_lists[batch_slice])
                text_bytes, token_offsets = _get_worker_codec(self.ranks).decode(ids)
                chunks.append(
                    to_binary_array(text_bytes, token_offsets[offsets]).cast(
                        pa.binary()
                    )
                )
            return pa.concat_arrays(chunks)

        return df.withColumn(
            "decoded", arrow_udf(decode_batch, "binary")(quoted(ids_col))
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``ids`` and ``decoded`` in a single pass, using one Python worker per task instead of two."""

        def round_trip_batch(texts: pa.Array) -> Fields:
            codec = _get_worker_codec(self.ranks)
            ids, offsets = codec.encode(texts)
            text_bytes, token_offsets = codec.decode(ids)
            return {
                "ids": to_list_array(ids, offsets),
                "decoded": to_binary_array(text_bytes, token_offsets[offsets]),
            }

        return with_text_fields(
            docs,
            text_col,
            round_trip_batch,
            "ids array<int>, decoded binary",
            CHUNK_BYTES,
        )

    def edit(
        self,
        df: DataFrame,
        start: Column,
        end: Column,
        replacement: Column,
        ids_col: str = "ids",
    ) -> DataFrame:
        """Update the token ids to substitute ``replacement`` for the zero-based code point range ``[start, end)``.

        Only the words around the edit are re-encoded, and the result matches a full re-encode. A null position means
        the end of the text. Null ids and a null ``replacement`` are treated as empty.
        """
        ship_package(df.sparkSession)

        def edit_batch(
            id_lists: pa.Array, starts: pa.Array, ends: pa.Array, replacements: pa.Array
        ) -> pa.Array:
            ids, offsets = flatten_lists(id_lists)
            edits = zip(
                np.split(ids, offsets[1:-1]),
                starts.to_pylist(),
                ends.to_pylist(),
                replacements.to_pylist(),
            )
            return pa.array(
                [_get_worker_codec(self.ranks).edit(*edit) for edit in edits],
                pa.list_(pa.int32()),
            )

        udf_args = (
            start.cast("bigint"),
            end.cast("bigint"),
            coalesce(replacement.cast("string"), lit("")),
        )
        return df.withColumn(
            ids_col, arrow_udf(edit_batch, "array<int>")(quoted(ids_col), *udf_args)
        )

    def append(self, df: DataFrame, suffix: Column, ids_col: str = "ids") -> DataFrame:
        """Update the token ids as if ``suffix`` had been appended to the text."""
        return self.edit(df, lit(None), lit(None), suffix, ids_col)


class _WorkerCodec:
    """Parsed vocabulary and encoder state, cached on each worker across tasks."""

    def __init__(self, ranks: bytes) -> None:
        self._vocabulary = Vocabulary.parse(ranks)
        tokens = self._vocabulary.tokens
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = SegmentEncoder(self._encode_segments, memory_bytes=_SEGMENT_BYTES)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token bytes and the byte offsets of the tokens."""
        if (
            not np.all((ids >= 0) & (ids < len(self._tokens)))
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("An id is not in the vocabulary")
        return flatten_binary(tokens)

    def edit(
        self, ids: np.ndarray, start: int | None, end: int | None, replacement: str
    ) -> np.ndarray:
        text_bytes, token_offsets = self.decode(ids)
        char_offsets = np.append(
            np.flatnonzero(text_bytes & 0xC0 != 0x80), len(text_bytes)
        )
        lo, hi = (
            char_offsets[-1 if pos is None else np.clip(pos, 0, len(char_offsets) - 1)]
            for pos in (start, end)
        )
        hi = max(lo, hi)
        # A word boundary depends on one preceding and two following bytes, so left and right stay valid after the edit.
        bounds = word_cuts(text_bytes, np.array([0, len(text_bytes)]))
        left = bounds[bounds <= lo - 2].max(initial=0)
        right = bounds[bounds > hi].min(initial=len(text_bytes))
        new_ids, _ = self.encode(
            pa.array(
                [
                    bytes(text_bytes[left:lo])
                    + replacement.encode()
                    + bytes(text_bytes[hi:right])
                ]
            )
        )
        token_start, token_end = np.searchsorted(token_offsets, [left, right])
        return np.concatenate([ids[:token_start], new_ids, ids[token_end:]])

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        """Encode segments, sorting their distinct pre-tokens so that one prefix table can reuse shared prefixes."""
        pretokenized = list(map(self._split, segments))
        prefix_table = PrefixTable(self._vocabulary)
        ranks = self._vocabulary.ranks
        ids_by_pretoken = {}
        for pretoken in sorted(set().union(*pretokenized)):
            pretoken_bytes = pretoken.encode()
            if pretoken_bytes in ranks:
                # As in tiktoken, a pre-token in the vocabulary maps directly to its id, even if no merges produce it.
                ids_by_pretoken[pretoken] = [ranks[pretoken_bytes]]
            else:
                prefix_table.become(pretoken_bytes)
                ids_by_pretoken[pretoken] = prefix_table.ids()
        return [
            [token for pretoken in segment for token in ids_by_pretoken[pretoken]]
            for segment in pretokenized
        ]


@lru_cache(maxsize=1)
def _get_worker_codec(ranks: bytes) -> _WorkerCodec:
    return _WorkerCodec(ranks)
