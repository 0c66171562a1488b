"""Sample data for the corpus tests. All texts, names, numbers and insults are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)

SYLLABLES = {
    "aa": "ka ki ko ma mi mo ra ri na ta o i",
    "bb": "th ng sh ed er st ou ea ly on a e",
    "cc": "ж ы да но ли ст во пр ка ще у я",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÄÖ İ ß ΟΔΟΣ. é, ́x 😀 漢字。",
    "no\xa0break \xa0and  wide 　 \x85 \x1cspaces\x00  ",
    "it's,we'll. 'tis  I'M\n\n  3.14,2 <|endoftext|> a.b , ",
    "﻿same\nsame\n \n \nsame\r\nsame",
    "a " * 30,
]


def prose(seed, n_words=80, language="bb"):
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
        ).strip(" ,.\n")
        + "."
    )


def make_low_quality_text(seed):
    """Generate text corrupted in one of three ways, selected by the seed."""
    words = prose(seed).split()
    variants = (
        " #$%## ".join(words),
        "!!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
    )
    return variants[seed % 3]


def make_token_boundary_texts(count):
    """Generate random strings from fragments that form or resemble token boundaries."""
    rng = random.Random(count)
    fragments = [
        *"   \n\t.,'1Σé漢😀<\xa0\x85\x1c\x7f\u0301\u1680\u180e\u2003\u3000\ufeff",
        "the",
        "'s",
        "'ll",
        "In",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(count)]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df, *names):
    """Add placeholder columns with the given names, plus one whose name contains a dot."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
