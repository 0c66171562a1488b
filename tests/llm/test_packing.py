"""Tests for sequence packing and token files against the tokenizer library's encoding of unsplit texts."""

import itertools
import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from flowprep.llm.packing import (
    SequencePacker,
    pack_lengths,
    assemble_sequences,
    pack_sum_of_squares,
)
from flowprep.llm.segments import SegmentEncoder
from flowprep.llm.token_files import ShardReader, read_token_files, write_token_files
from flowprep.llm.tokenizing import DocumentTokenizer
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    make_token_boundary_texts,
    add_conflicting_columns,
)
from tests.support import setting

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def encode_to_lists(tokenizer, texts):
    ((_, ids, offsets),) = tokenizer.encode([pa.record_batch({"text": texts})])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def signed_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_segment_encoding_matches_full_text_encoding(name):
    texts = [*EDGE_CASE_TEXTS[1:], *make_token_boundary_texts(5_000)]
    assert encode_to_lists(
        DocumentTokenizer.from_file(name, 1), texts
    ) == brute_force.encode_texts(name, texts, 1)


def test_small_cache_evicts_rare_segments_and_encodes_correctly():
    cache_misses = Counter()

    def encode_segments(segments):
        cache_misses.update(segments)
        return [segment.encode() for segment in segments]

    encoder = SegmentEncoder(encode_segments, memory_bytes=2_000)
    for text in [f"the word{n % 30}" for n in range(60)]:
        assert bytes(encoder(pa.array([text]))[0].tolist()).decode() == text
    assert (cache_misses["the"], cache_misses[" word20"]) == (1, 2)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(brute_force.get_tokenizer_path(BYTES).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(config))
    assert encode_to_lists(
        DocumentTokenizer.from_file(path, 1), ["So, no."]
    ) == brute_force.encode_texts(path, ["So, no."], 1)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(
            count**2 for load, count in Counter(loads.values()).items() if load < 12
        )

    loads = Counter()
    for length, bin_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        candidates = [
            loads + Counter({n: length})
            for n in range(len(loads) + 1)
            if loads[n] + length <= 12
        ]
        assert offset == loads[bin_id]
        loads[bin_id] += length
        assert loads in candidates and sum_of_squares(loads) == min(
            map(sum_of_squares, candidates)
        )


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 4_096), (800, 1_800), (400, 800), (1, 300)]
)
def test_packing_is_contiguous_and_no_worse_than_best_fit_decreasing(shortest, longest):
    lengths = np.sort(np.random.default_rng(0).integers(shortest, longest + 1, 3_000))[
        ::-1
    ]
    bins, offsets = pack_lengths(lengths, 4_096)
    loads = Counter()
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths)):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert max(loads.values()) <= 4_096 and len(
        loads
    ) <= brute_force.count_best_fit_bins(lengths.tolist(), 4_096)


def test_exact_fit_lengths_use_fewer_bins_than_best_fit():
    lengths = np.repeat([8, 6, 5], 60)
    assert (
        len(set(pack_lengths(lengths, 16)[0]))
        <= brute_force.count_best_fit_bins(lengths.tolist(), 16) - 2
    )


def test_packed_sequences_contain_every_token_once_and_are_nearly_full(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, prose(0, 20_000)]
    texts += [prose(n, rng.randint(1, 60)) for n in range(600)]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "piece", "length", "offset", "key"
    )
    packed = (
        SequencePacker(capacity=128, shard_pieces=400)
        .pack(docs, DocumentTokenizer.from_file(WORDS, 1))
        .collect()
    )
    chunks = {}
    for sequence in packed:
        boundaries = list(
            itertools.accumulate(
                (chunk.length for chunk in sequence.documents), initial=0
            )
        )
        assert [
            *(chunk.offset for chunk in sequence.documents),
            sequence.n_tokens,
        ] == boundaries and boundaries[-1] <= 128
        chunks |= {
            chunk[:2]: sequence.ids[4 * a : 4 * b]
            for chunk, a, b in zip(sequence.documents, boundaries, boundaries[1:])
        }
    ids = brute_force.encode_texts(WORDS, texts, 1)
    expected_chunks = {
        (n, start // 128): token_ids[start : start + 128]
        for n, token_ids in enumerate(ids)
        for start in range(0, len(token_ids), 128)
    }
    assert chunks == {
        key: brute_force.token_ids_to_bytes(token_ids)
        for key, token_ids in expected_chunks.items()
    }
    assert (
        sum(sequence.n_tokens for sequence in packed)
        == sum(map(len, ids))
        > 0.98 * 128 * len(packed)
    )


def test_placement_is_independent_of_partitioning_and_spreads_duplicates_across_shards(
    spark,
):
    packer = SequencePacker(capacity=50, shard_pieces=100)
    chunks_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 7 % 50 + 1 AS length"
    )
    assert set(packer.place(chunks_df).collect()) == set(
        packer.place(chunks_df.repartition(5)).collect()
    )
    duplicates_df = spark.range(600).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "5L AS length", "X'00' AS ids"
    )
    sequences = (
        assemble_sequences(packer.place(duplicates_df))
        .selectExpr("sequence_id % 6 AS shard", "n_tokens")
        .toPandas()
    )
    assert (
        sequences.n_tokens.sum() == 3_000
        and sequences.groupby("shard").n_tokens.sum().max() < 750
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_key_order(spark, output, end_id, id_type):
    rows = [
        (None, "first"),
        *enumerate(
            [*EDGE_CASE_TEXTS, prose(0, 50_000), *map(prose, range(60))], start=-5
        ),
    ]
    rows += [(99, text) for text in sorted("aab", key=signed_hash)]
    docs = add_conflicting_columns(documents(spark, rows[::-1]), "key")
    tokenizer = DocumentTokenizer.from_file(BYTES, end_id)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_token_files(docs, tokenizer, output)
    # Simulate a partial file left by a failed task attempt.
    (output / "shard-000000-lost.bin").write_bytes(b"\x01")

    ids = brute_force.encode_texts(BYTES, [text for _, text in rows], end_id)
    starts = list(itertools.accumulate(map(len, ids), initial=0))
    expected = [
        (key, start, len(token_ids), brute_force.token_ids_to_bytes(token_ids))
        for (key, _), start, token_ids in zip(rows, starts, ids)
    ]
    assert read_token_files(spark, output).orderBy("start").collect() == expected

    shards = pd.read_parquet(output / "shards").sort_values("shard")
    paths = [Path(output, name) for name in shards.name]
    assert len(paths) > 3 and [
        i for path in paths for i in np.memmap(f"{path}.bin", id_type, "r")
    ] == sum(ids, [])
    offsets = [
        np.fromfile(f"{path}.idx", "<u8")[:-1] + base
        for path, base in zip(paths, shards.token_base)
    ]
    assert np.concatenate(offsets).tolist() == starts[:-1]
    assert (
        ShardReader(str(paths[2]), id_type).document(1).tolist()
        == ids[shards.document_base.iloc[2] + 1]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer, output)


@pytest.mark.parametrize("text", ["string(id)", "'one and the same'"])
def test_hot_key_is_distributed_across_shards(spark, output, text):
    docs = spark.range(0, 4_000, 1, 16).selectExpr(
        "IF(id % 4 = 0, id, 2001) AS doc_id", f"{text} AS text"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_token_files(docs, DocumentTokenizer.from_file(BYTES, 2), output)
    assert pd.read_parquet(output / "shards").n_documents.max() < 1_000
    written = read_token_files(spark, output).orderBy("start").toPandas()
    assert written.doc_id.tolist() == sorted(docs.toPandas().doc_id)
    assert (written.start == written.n_tokens.cumsum() - written.n_tokens).all()
