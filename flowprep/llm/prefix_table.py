"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Each prefix therefore has exactly one valid last token: the one compatible with the last token of the preceding prefix.
"""

from __future__ import annotations

import base64
import math
from functools import lru_cache

# Sentinel that precedes the first token.
START = -1

_PAIR_CACHE_SIZE = 1 << 18


class Vocabulary:
    """BPE tokens indexed by merge rank. Lower ranks merge first, and ties go to the leftmost pair."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = ranks
        self.tokens = {START: b"", **{rank: token for token, rank in ranks.items()}}
        self.longest = max(map(len, ranks))
        self.may_follow = lru_cache(maxsize=_PAIR_CACHE_SIZE)(self._may_follow)

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """Parse a vocabulary with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, content.splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens yields the same two tokens."""
        content = self.tokens[left] + self.tokens[right]
        pair_boundary = len(self.tokens[left])
        boundaries = list(range(len(content) + 1))
        while pair_boundary in boundaries and len(boundaries) > 2:
            merge_ranks = (
                self.ranks.get(content[start:end], math.inf)
                for start, end in zip(boundaries, boundaries[2:])
            )
            rank, boundary = min(zip(merge_ranks, boundaries[1:]))
            if rank == math.inf:
                break
            boundaries.remove(boundary)
        return set(boundaries) == {0, pair_boundary, len(content)}


class PrefixTable:
    """Stores a byte string and the last token of each prefix's encoding. Runs in time linear in the byte length."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.content = b""
        self._last = [START]

    def ids(self, end: int | None = None) -> list[int]:
        """Return the token IDs for the content, or for its first ``end`` bytes."""
        end = len(self.content) if end is None else end
        tokens = self.vocabulary.tokens
        last_tokens = self._last
        reversed_ids = []
        while end:
            reversed_ids.append(last_tokens[end])
            end -= len(tokens[last_tokens[end]])
        return reversed_ids[::-1]

    def append(self, suffix: bytes) -> None:
        """Append bytes, computing entries only for the new prefixes."""
        self.content += suffix
        self._fill(len(self.content))

    def become(self, content: bytes) -> None:
        """Replace the entire content, reusing the entries for the common prefix of the old and new content."""
        common_length = 0
        for old, new in zip(self.content, content):
            if old != new:
                break
            common_length += 1
        del self._last[common_length + 1 :]
        self.content = content
        self._fill(len(content))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replace ``content[start:end]`` with ``new`` and return the number of prefixes recomputed.

        Each entry depends only on the preceding entries within the maximum token length. Once that many consecutive
        entries after the edit are unchanged, all later entries can be reused.
        """
        old_tail = self._last[end:]
        max_token_length = self.vocabulary.longest
        del self._last[start + 1 :]
        self.content = self.content[:start] + new + self.content[end:]
        for offset in range(max_token_length, len(old_tail), max_token_length):
            self._fill(start + len(new) + offset)
            if (
                self._last[-max_token_length:]
                == old_tail[offset - max_token_length + 1 : offset + 1]
            ):
                self._last += old_tail[offset + 1 :]
                return len(new) + offset
        self._fill(len(self.content))
        return len(self.content) - start

    def _fill(self, stop: int) -> None:
        content, last_tokens = self.content, self._last
        get_rank = self.vocabulary.ranks.get
        may_follow = self.vocabulary.may_follow
        for end in range(len(last_tokens), stop + 1):
            start = end - 1
            while (token := get_rank(content[start:end])) is None or not may_follow(
                last_tokens[start], token
            ):
                start -= 1
            last_tokens.append(token)
