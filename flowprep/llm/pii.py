"""Detect and mask PII with built-in Spark functions, row by row and without a shuffle.

A regex finds candidate spans, a validator checks them, and context keywords raise or lower their score.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    upper,
    when,
)

from flowprep.functions.names import quoted
from flowprep.llm import validators
from flowprep.llm.frames import bind
from flowprep.llm.texts import sanitize_text

MIN_SCORE = 0.5

# Context window size in characters on each side of a match, and the score adjustment for a keyword in that window.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

_SPANS_SCHEMA = "array<struct<start bigint, rank int, end bigint, kind string, score double, certain boolean>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. ``pattern`` is a Java regex that must not match the empty string.

    ``trigger`` is a cheap prefilter: texts that don't match it are skipped. Validated matches get the base ``score``
    and are reported if their context-adjusted score meets the threshold, or unconditionally if ``certain`` is set.
    """

    kind: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] = isnotnull
    supporting: str = ""
    opposing: str = ""
    trigger: str = "[0-9]"
    certain: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs of letters or
# digits. For the four ``certain`` recognizers, they don't change what the pattern matches.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        supporting="contact email mail write",
        trigger="@",
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.6,
        validator=validators.is_ip_address,
        supporting="address client host ip server",
        opposing="build release section version",
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.65,
        validator=validators.is_card_number,
        supporting="amex card credit debit mastercard payment visa",
        opposing="isbn order serial tracking",
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        validator=validators.is_phone_number,
        supporting="call fax mobile phone tel telephone",
        certain=True,
    ),
    # Card or phone numbers next to other digits. The patterns above consume the extra digits, so validation fails.
    Recognizer(
        "embedded_card",
        r"\b(?<![0-9][.,])[2-6][0-9]{3}(?:[0-9]{11,12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})\b",
        score=0.5,
        validator=validators.is_card_number,
        supporting="amex card credit debit mastercard payment visa",
        opposing="isbn order serial tracking",
    ),
    Recognizer(
        "formatted_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        score=0.5,
        supporting="call fax mobile phone tel telephone",
        opposing="invoice order part serial",
    ),
    Recognizer(
        "local_phone",
        r"\b(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        score=0.25,
        supporting="call fax mobile phone tel telephone",
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN})\b",
        score=0.75,
        validator=validators.passes_mod_97,
        supporting="account bank iban transfer",
    ),
    Recognizer(
        "ssn",
        r"\b(?<![0-9]-)[0-9]{3}-[0-9]{2}-[0-9]{4}\b(?!-[0-9])",
        score=0.3,
        validator=validators.is_social_security_number,
        supporting="security social ssn taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        score=0.2,
        validator=validators.is_routing_number,
        supporting="aba routing",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start``, ``end`` and ``score`` structs, sorted by recognizer, then start.

    Offsets are zero-based code point positions with an exclusive end. Matches of each kind are leftmost and
    non-overlapping, and rejected matches aren't rescanned. Different kinds may overlap, but a span that isn't
    ``certain`` is dropped if the preceding span contains it. A null or empty text yields an empty array.
    """
    spans = bind(
        sanitize_text(text),
        lambda content: _find_spans(content, recognizers, min_score),
    )
    by_kind = sort_array(
        transform(
            spans,
            lambda span: _select_fields(span, "rank", "start", "end", "kind", "score"),
        )
    )
    return docs.withColumn(
        "spans",
        transform(
            by_kind, lambda span: _select_fields(span, "kind", "start", "end", "score")
        ),
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Replace each span that ``detect_pii`` reports with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Null texts and texts without PII are
    unchanged.
    """

    def mask_text(content: Column) -> Column:
        spans = _find_spans(content, recognizers, min_score)
        return bind(
            spans,
            lambda detected: when(size(detected) > 0, _mask_spans(content, detected)),
        )

    return docs.withColumn(
        text, coalesce(bind(sanitize_text(text), mask_text), col(quoted(text)))
    )


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Return the spans to report from all recognizers, sorted by start offset."""
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def run_recognizers(triggered: Column) -> Column:
        spans_by_kind = (
            when(
                triggered[triggers.index(recognizer.trigger)],
                _find_validated_spans(text, recognizer, rank),
            )
            for rank, recognizer in enumerate(recognizers)
        )
        candidates = flatten(array_compact(F.array(*spans_by_kind))).cast(_SPANS_SCHEMA)
        return sort_array(
            F.filter(
                candidates, lambda span: span["certain"] | (span["score"] >= min_score)
            )
        )

    def drop_nested_spans(spans: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["certain"]
            | (i == 0)
            | (span["end"] > get(spans, i - 1)["end"]),
        )

    return bind(
        bind(F.array(*map(text.rlike, triggers)), run_recognizers), drop_nested_spans
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans, or null if there are none.

    Offsets are derived from the lengths of the matches and of the gaps between them.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_CHARS)),
                left(gaps[i + 1], lit(CONTEXT_CHARS)),
            )
            start = end - F.length(matches[i])
            score = _score_match(recognizer, context)
            fields = F.struct(
                start,
                lit(rank),
                end + 0,
                lit(recognizer.kind),
                score,
                lit(recognizer.certain),
            )
            return when(recognizer.validator(matches[i]), fields)

        end_deltas = transform(
            matches,
            lambda match, i: (F.length(gaps[i]) + F.length(match)).cast("bigint"),
        )
        return array_compact(transform(bind(end_deltas, _prefix_sums), build_span))

    def validate_matches(matches: Column) -> Column:
        spans = bind(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recognizer.validator), spans)

    return bind(regexp_extract_all(text, lit(recognizer.pattern), 0), validate_matches)


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_keyword(keywords: str) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(keywords.split())})\b").cast("int")
            if keywords
            else lit(0)
        )

    score = recognizer.score + CONTEXT_WEIGHT * (
        has_keyword(recognizer.supporting) - has_keyword(recognizer.opposing)
    )
    return F.round(greatest(lit(0.0), least(lit(1.0), score)), 6)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums of a non-empty array in blocks, since appending one element at a time is quadratic."""
    block_size = ceil(sqrt(size(values))).cast("int")

    def sum_range(array: Column, first: Column, last: Column) -> Column:
        return aggregate(
            sequence(first, last), lit(0).cast("bigint"), lambda acc, i: acc + array[i]
        )

    def block_index(i: Column) -> Column:
        return floor(i / block_size).cast("int")

    blocks = sequence(lit(0), block_index(size(values) - 1))
    prev_block_sums = transform(
        blocks,
        lambda b: when(
            b > 0, sum_range(values, (b - 1) * block_size, b * block_size - 1)
        ).otherwise(0),
    )
    block_offsets = bind(
        prev_block_sums,
        lambda sums: transform(blocks, lambda b: sum_range(sums, lit(0), b)),
    )
    return bind(
        block_offsets,
        lambda offsets: transform(
            values,
            lambda _, i: offsets[block_index(i)]
            + sum_range(values, i - i % block_size, i),
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    Starts and ends are sorted independently, so the text between one end and the next start is outside all spans.
    """

    def build_masked_text(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark, or decoding would strip a leading U+FEFF from the segment.
            segment = utf32.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= ends[i],
                concat(slice_text(ends[i], span["start"]), placeholder),
            )

        tail = slice_text(element_at(ends, -1), F.length(text))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    sorted_ends = sort_array(array_append(spans["end"], lit(0).cast("bigint")))
    # UTF-32 uses four bytes per code point, so a segment can be sliced without scanning the preceding text.
    return bind(
        encode(text, "UTF-32"),
        lambda utf32: bind(sorted_ends, lambda ends: build_masked_text(utf32, ends)),
    )


def _select_fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))
