"""Encode each distinct word once by splitting texts at guaranteed token boundaries and caching the segments."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa

from flowprep.llm.arrays import to_binary_array, flatten_binary

# Larger chunks deduplicate better, because a smaller fraction of their segments are distinct.
CHUNK_BYTES = 1 << 21

MAX_VOCABULARY_BYTES = 64 << 20

# Memory budget for each worker's segment cache, including Python's per-entry overhead.
CACHE_BYTES = 160 << 20
_CACHE_ENTRY_BYTES = 120

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_KNOWN_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file so its contents can be shipped with tasks and executors don't need a local copy.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return file.read_bytes()


def word_cuts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of the positions where a word pre-tokenizer always splits.

    Texts are split before a space followed by a visible character, and between an ASCII letter and a period or comma.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary[spaces] = _KNOWN_NON_WHITESPACE[content[spaces + 1]]
    before_punctuation = np.flatnonzero(
        (content[1:] == ord(".")) | (content[1:] == ord(","))
    )
    is_boundary[before_punctuation + 1] = _ASCII_LETTER[content[before_punctuation]]
    # Don't split at a text's last byte, since the lookahead there reads from the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def no_cuts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return only the text boundaries, for tokenizers whose tokens may span words."""
    return np.unique(offsets)


class SegmentEncoder:
    """Encodes chunks of texts, caching token ids per segment and calling ``encode_new`` only for cache misses."""

    def __init__(
        self,
        encode_new: Callable[[list[str]], Iterable[Sequence[int]]],
        find_boundaries: Callable[[np.ndarray, np.ndarray], np.ndarray] = word_cuts,
        memory_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_new = encode_new
        self._find_cuts = find_boundaries
        self._memory_bytes = memory_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, offsets = flatten_binary(texts)
        boundaries = self._find_cuts(content, offsets)
        segments = to_binary_array(content, boundaries).dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, starts = flatten_binary(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return ids.view("<i4"), starts[np.searchsorted(boundaries, offsets)] // 4

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if self._known_bytes > self._memory_bytes:
            # Evict the newest half of the cache, since frequent segments tend to be inserted early.
            while self._known_bytes > self._memory_bytes // 2:
                self._known_bytes -= _CACHE_ENTRY_BYTES + sum(
                    map(len, self._known.popitem())
                )
        encoded = list(map(self._known.get, segments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode_new([segments[i].decode() for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = self._known[segments[i]] = pack(f"<{len(ids)}i", *ids)
            self._known_bytes += _CACHE_ENTRY_BYTES + len(segments[i]) + 4 * len(ids)
        return encoded
