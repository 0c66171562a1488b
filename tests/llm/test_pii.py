"""Tests for PII detection and masking. All addresses and numbers are fictitious or published sample values."""

import random

from flowprep.llm.pii import detect_pii, mask_pii
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    add_conflicting_columns,
)

CARD_NUMBER = "4111111111111111"
HIGH_CONFIDENCE_TYPES = ("email", "ip", "card", "phone")
FRAGMENTS = [
    *"a1.@-+_ (\né😀",
    "a@b.c",
    "1.2.3.4",
    "256",
    "007",
    CARD_NUMBER,
    "4111 1111-1111 1111",
    "+1 (555) 555-0100",
]


def collect_pii_spans(spark, texts):
    rows_by_id = collect_by_id(
        detect_pii(
            add_conflicting_columns(
                documents(spark, enumerate(texts)), "spans", "start"
            )
        )
    )
    return [rows_by_id[n].spans for n in range(len(texts))]


def certain(spans):
    return [span[:3] for span in spans if span.kind in HIGH_CONFIDENCE_TYPES]


def test_high_confidence_spans_match_reference_and_masks_cover_exact_spans(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(2_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
        "﻿ a@b.c﻿",
    ]
    detected_spans = collect_pii_spans(spark, texts)
    assert list(map(certain, detected_spans)) == list(
        map(brute_force.certain_spans, texts)
    )
    masked_df = mask_pii(documents(spark, enumerate(texts)))
    stripped_rows = collect_by_id(
        masked_df.selectExpr(
            "doc_id", r"regexp_replace(text, '\\[[A-Z_]+\\]', '') AS text"
        )
    )
    for n, (text, spans) in enumerate(zip(texts, detected_spans)):
        masked_positions = {
            pos for span in spans for pos in range(span.start, span.end)
        }
        assert stripped_rows[n].text == (
            text
            and "".join(
                char for pos, char in enumerate(text) if pos not in masked_positions
            )
        )


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "a" * 500_000 + " @ 1",
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + "(" * 500_000,
        "x@" + "y." * 200_000,
    ]
    *long_run_spans, long_domain_spans, repeated_email_spans = collect_pii_spans(
        spark, [*texts, "é a@b.c " * 20_000]
    )
    assert long_run_spans == [[]] * 4 and certain(long_domain_spans) == [
        ("email", 0, 400_001)
    ]
    assert certain(repeated_email_spans) == [
        ("email", 8 * n + 2, 8 * n + 7) for n in range(20_000)
    ]


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 EUR": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "GB82WEST12345698765432 GB82WEST12345698765433": [
            ("iban", "GB82WEST12345698765432")
        ],
        "SSN: 078-05-1120": [("ssn", "078-05-1120")],
        "part 078-05-1120": [],
        "SSN: 666-05-1120": [],
        "routing 123456780, routing 123456781": [("routing_number", "123456780")],
        "555-555-0100 is my phone": [("local_phone", "555-555-0100")],
        f"phone {'far ' * 20}555-555-0100": [],
        f"+1 (555) 555-0100 {CARD_NUMBER}": [
            ("embedded_card", CARD_NUMBER),
            ("formatted_phone", "+1 (555) 555-0100"),
        ],
        f"order 12345 {CARD_NUMBER}": [],
        f"{CARD_NUMBER} or +1 (555) 555-0100": [
            ("card", CARD_NUMBER),
            ("phone", "+1 (555) 555-0100"),
        ],
    }
    actual = zip(cases, collect_pii_spans(spark, list(cases)))
    assert {
        text: [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in actual
    } == cases


def test_context_adjusts_score_without_dropping_high_confidence_spans(spark):
    detected_spans = collect_pii_spans(
        spark, ["Version 1.2.3.4", "see 1.2.3.4", "server 1.2.3.4"]
    )
    assert [span.score for (span,) in detected_spans] == [0.25, 0.6, 0.95]


def test_mask_pii_uses_type_placeholders_and_preserves_duplicate_rows(spark):
    rows = [(None, "😀 me@1.2.3.4, 9.9.9.9!")] * 2
    masked_df = mask_pii(documents(spark, rows))
    assert [row.text for row in masked_df.collect()] == ["😀 [EMAIL], [IP]!"] * 2
