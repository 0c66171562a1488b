"""Character, word and line statistics for texts in any whitespace-delimited language."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowprep.llm.arrays import to_binary_array, parent_indices
from flowprep.llm.texts import (
    Fields,
    all_characters,
    to_code_points,
    letter_table,
    pad_texts,
    with_text_fields,
)

REPEAT_WINDOW = 8
SHORT_WORD_LENGTH = 3

# SPACES are the word delimiters. PUNCTUATION lists the marks normally attached to words in prose.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:?!'\"()-¿¡«»‘’“”„–—…。、，？！"
SENTENCE_ENDS = '.?!"»”…。？！'

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among the SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_finished_lines": "lines that end like a sentence",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_doubled_marks": "symbols and punctuation marks that repeat the character before them",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, and otherwise only punctuation that isn't doubled",
    "n_short_words": "words with a letter and at most SHORT_WORD characters, as most function words are",
    "n_distinct_words": "different words",
    "n_stutters": "words that repeat the word before them",
}

# Each ratio's numerator and denominator, as SQL expressions over the count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "doubled_marks_per_word": ("n_doubled_marks", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "word_variety": ("n_distinct_words", "sqrt(n_words)"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "finished_line_share": ("n_finished_lines", "n_lines"),
}

# Character classes, also used as bit positions in the per-word flags.
_SPACE, _LETTER, _CAPITAL, _DIGIT, _OTHER, _SYMBOL, _PUNCTUATION, _DOUBLED = range(8)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` columns, computed over each full text without a shuffle.

    All statistics are zero for null or blank texts. Ratios with a zero denominator are also zero.
    """
    counts_df = with_text_fields(
        docs, text, count_texts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    ratios = {
        name: expr(f"{numer} / greatest({denom}, 1)")
        for name, (numer, denom) in RATIOS.items()
    }
    return counts_df.withColumns(ratios)


def count_texts(texts: pa.Array) -> Fields:
    """Compute the ``COUNTS`` for a chunk of texts."""
    return {**_count_characters(texts), **_count_words(texts), **_count_lines(texts)}


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.where(letter_table(), _LETTER, _OTHER).astype(np.uint8)
    table[letter_table() & np.strings.isupper(all_characters())] = _CAPITAL
    table[np.strings.isdecimal(all_characters())] = _DIGIT
    for char_class, chars in (
        (_SPACE, SPACES),
        (_SYMBOL, SYMBOLS),
        (_PUNCTUATION, PUNCTUATION),
    ):
        table[list(map(ord, chars))] = char_class
    return table


def _count_characters(texts: pa.Array) -> Fields:
    code_points, lengths = to_code_points(pad_texts(texts, " "))
    char_classes = _build_char_class_table().take(code_points)
    doc_idx = parent_indices(lengths)
    n = len(texts)
    class_counts = (
        np.bincount(doc_idx * 8 + char_classes, minlength=n * 8).reshape(n, 8).T
    )
    is_doubled = (char_classes >= _SYMBOL) & (code_points == np.roll(code_points, 1))
    starts, ends = (
        (np.flatnonzero(np.diff(char_classes == _SPACE)) + 1).reshape(-1, 2).T
    )
    word_flags = np.bitwise_or.reduceat(
        (1 << char_classes) | (is_doubled.view(np.uint8) << _DOUBLED), starts
    )
    has_letter = word_flags & (1 << _LETTER | 1 << _CAPITAL) > 0
    has_noise = word_flags & (1 << _DIGIT | 1 << _SYMBOL | 1 << _DOUBLED) > 0
    word_doc_idx = doc_idx[starts]
    return {
        "word_chars": lengths - class_counts[_SPACE],
        "n_symbols": class_counts[_SYMBOL],
        "n_letters": class_counts[_LETTER] + class_counts[_CAPITAL],
        "n_capitals": class_counts[_CAPITAL],
        "n_digits": class_counts[_DIGIT],
        "n_doubled_marks": np.bincount(doc_idx[is_doubled], minlength=n),
        "n_letter_words": np.bincount(word_doc_idx[has_letter], minlength=n),
        "n_plain_words": np.bincount(
            word_doc_idx[has_letter & ~has_noise], minlength=n
        ),
        "n_short_words": np.bincount(
            word_doc_idx[has_letter & (ends - starts <= SHORT_WORD_LENGTH)], minlength=n
        ),
    }


def _count_words(texts: pa.Array) -> Fields:
    words = pc.ascii_split_whitespace(texts)
    n = len(texts)
    non_empty = pc.binary_length(words.flatten()).to_numpy() > 0
    doc_idx = parent_indices(words.value_lengths().to_numpy())[non_empty]
    word_ids = _factorize(words.flatten())[non_empty]
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    return {
        "n_words": np.bincount(doc_idx, minlength=n),
        "n_distinct_words": _count_distinct(doc_idx, word_ids, n),
        "n_stutters": np.bincount(doc_idx[1:][repeats_previous], minlength=n),
        "n_repeat_words": np.bincount(
            doc_idx[_in_repeated_window(doc_idx, word_ids)], minlength=n
        ),
    }


def _count_lines(texts: pa.Array) -> Fields:
    lines = pc.split_pattern(texts, "\n")
    n = len(texts)
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.flatten()), -1)
    non_empty = pc.binary_length(last_char).to_numpy() > 0
    ends_sentence = pc.is_in(
        last_char, pa.array(list(SENTENCE_ENDS), last_char.type)
    ).to_numpy(zero_copy_only=False)
    doc_idx = parent_indices(lines.value_lengths().to_numpy())
    n_lines = np.bincount(doc_idx[non_empty], minlength=n)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct(
            doc_idx[non_empty], _factorize(lines.flatten())[non_empty], n
        ),
        "n_finished_lines": np.bincount(doc_idx[ends_sentence], minlength=n),
    }


def _in_repeated_window(doc_idx: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their document. N-grams are compared exactly."""
    starts = np.flatnonzero(
        doc_idx[REPEAT_WINDOW - 1 :] == doc_idx[: 1 - REPEAT_WINDOW]
    )
    ngrams = np.column_stack(
        [
            doc_idx[starts],
            *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
        ]
    )
    ngram_ids = _factorize(
        to_binary_array(ngrams.ravel(), np.arange(len(starts) + 1) * ngrams.shape[1])
    )
    mask = np.zeros(len(word_ids), bool)
    mask[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return mask


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode the values as integer codes, with one code per distinct value."""
    return values.dictionary_encode().indices.to_numpy()


def _count_distinct(doc_idx: np.ndarray, codes: np.ndarray, n_docs: int) -> np.ndarray:
    keys = np.sort(doc_idx.astype(np.int64) << 32 | codes)
    return np.bincount(keys[np.diff(keys, prepend=-1) > 0] >> 32, minlength=n_docs)
