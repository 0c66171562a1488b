"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flowprep.llm.segments import CHUNK_BYTES, SegmentEncoder, no_cuts, read_vocabulary
from flowprep.llm.texts import iter_text_chunks

# Covers every kind of segment boundary in varied contexts, to check that per-segment and whole-text encoding match.
_PROBE_TEXT = "It is one of the  best, isn't it. In the U.S. we'll see\n\n 1,000.5 é. x,y 's   (a.b)... The end.\n "


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes whole documents and appends ``end_id`` to each.

    No other special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """

    definition: bytes = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentTokenizer:
        return cls(read_vocabulary(path), end_id)

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_buffer(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk of rows with the concatenated token ids of its ``text`` column and the document offsets."""
        encoder = _get_encoder(self.definition)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            ids, offsets = encoder(chunk["text"])
            yield chunk, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> SegmentEncoder:
    """Return the encoder, cached per worker and shared across its tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    segment_encoder = SegmentEncoder(encode)
    supports_segments = (
        segment_encoder(pa.array([_PROBE_TEXT]))[0].tolist() == encode([_PROBE_TEXT])[0]
    )
    return segment_encoder if supports_segments else SegmentEncoder(encode, no_cuts)
