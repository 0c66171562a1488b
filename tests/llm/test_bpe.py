"""Tests for the prefix-table BPE encoder against tiktoken and a naive pairwise-merge reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flowprep.llm.bpe import BytePairCodec
from flowprep.llm.prefix_table import PrefixTable, Vocabulary
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    make_token_boundary_texts,
    add_conflicting_columns,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def byte_strings(**size_kwargs):
    return st.text("ab", **size_kwargs).map(str.encode)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(RANKS_FILE)


def reference_bpe_encode(content, ranks):
    parts = [bytes([byte]) for byte in content]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(byte_strings(min_size=2, max_size=4), unique=True),
    byte_strings(max_size=40),
    byte_strings(),
    st.randoms(),
)
def test_prefixes_appends_and_edits_match_reference_for_any_ranks(
    tokens, content, replacement, rng
):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    table = PrefixTable(Vocabulary(ranks))
    table.append(content[:5])
    table.append(content[5:])
    assert all(
        table.ids(end) == reference_bpe_encode(content[:end], ranks)
        for end in range(len(content) + 1)
    )
    start, end = sorted(rng.randint(0, len(content)) for _ in range(2))
    table.replace(start, end, replacement)
    assert table.ids() == reference_bpe_encode(
        content[:start] + replacement + content[end:], ranks
    )
    table.become(content)
    assert table.ids() == reference_bpe_encode(content, ranks)


def test_edit_in_long_word_recomputes_only_nearby_prefixes(codec):
    table = PrefixTable(Vocabulary.parse(codec.ranks))
    table.append("".join(filter(str.isalpha, prose(0, 3_000))).encode())
    assert table.replace(5_000, 5_003, b"edit") < 100
    assert table.ids() == brute_force.tiktoken_encoding(RANKS_FILE).encode_ordinary(
        table.content.decode()
    )


@pytest.mark.parametrize("ranks", [RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_token_boundary_texts(1_500),
        prose(0, 300_000, "cc"),
        "x" * 30_000,
        " " * 5_000 + "y",
    ]
    codec = BytePairCodec.from_file(ranks)
    encoding = brute_force.tiktoken_encoding(ranks)
    actual = collect_by_id(
        codec.decode(
            codec.encode(
                add_conflicting_columns(
                    documents(spark, enumerate(texts)), "ids", "decoded"
                )
            )
        )
    )
    for n, text in enumerate(texts):
        assert (
            actual[n].ids == encoding.encode_ordinary(text or "")
            and actual[n].decoded == (text or "").encode()
        )


def test_edit_and_append_match_full_reencoding(spark, codec):
    rng = random.Random(0)
    texts = make_token_boundary_texts(1_000)
    starts = [rng.randint(0, len(text)) for text in texts]
    ends = [start + rng.randint(0, 3) for start in starts]
    replacements = [text[: rng.randint(0, 3)] for text in texts[::-1]]
    encoded_df = codec.encode(
        spark.createDataFrame(
            pa.table({"text": texts, "start": starts, "end": ends, "new": replacements})
        )
    )
    edited_df = codec.append(
        codec.edit(encoded_df, col("start"), col("end"), col("new")), col("new")
    )
    for row in edited_df.collect():
        text = row.text[: row.start] + row.new + row.text[row.end :] + row.new
        assert row.ids == brute_force.tiktoken_encoding(RANKS_FILE).encode_ordinary(
            text
        )


def test_invalid_utf8_null_ids_and_unknown_ids(spark, codec):
    assert (
        codec.decode(codec.encode(spark.sql("SELECT string(X'61FF') AS text")))
        .first()
        .decoded
        == "a�".encode()
    )
    assert (
        codec.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"))
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        codec.decode(spark.sql("SELECT array(1, 60000) AS ids")).collect()
