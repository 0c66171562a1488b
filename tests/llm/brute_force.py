"""Brute-force reference implementations that share no code with the operators under test."""

import base64
import os
import re
import struct
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def simhash(text, n=4):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_hamming_components(fingerprints, max_distance=4):
    """Find connected components by pairwise Hamming distance, given a mapping of IDs to unsigned fingerprints."""
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    neighbours = (
        np.flatnonzero(np.bitwise_count(values ^ value) <= max_distance)
        for value in values
    )
    return find_connected_components(
        ids, ((a, ids[i]) for a, indices in zip(ids, neighbours) for i in indices)
    )


def count_best_fit_bins(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        if (
            best_fit := min(
                (space for space in free_space if space >= length), default=None
            )
        ) is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def find_cosine_links(vectors, min_cosine=0.95):
    """Return each ID's degree and connected component in the pairwise cosine similarity graph.

    All vectors must be valid and have the same dimension.
    """
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = find_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return {
        key: (int(degree), roots[key])
        for key, degree in zip(ids, adjacency.sum(axis=1))
    }


def compute_text_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(8)
            }
        ),
    }


def certain_spans(text):
    """Return ``(kind, start, end)`` for each valid regex match of an email, IP address, card or phone number."""

    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    def is_valid_octet(octet):
        return len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: all(map(is_valid_octet, s.split("."))),
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 13 <= len(get_digits(s)) <= 19 and passes_luhn(get_digits(s)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(get_digits(s)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, regex, check in rules
        for m in re.finditer(regex, text or "")
        if check(m[0])
    ]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tiktoken_encoding(name):
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _load_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_texts(name, texts, eos_token_id):
    """Tokenize the texts in one call, without chunking, and append the EOS token to each."""
    encodings = _load_tokenizer(name).encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]


def token_ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids):
    return zlib.crc32(token_ids_to_bytes(ids))
