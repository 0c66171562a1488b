"""Tests for SimHash and embedding deduplication, and the underlying graph code, against all-pairs references."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, spark_partition_id, when

from flowprep.llm.embedding_dedup import CollisionCountingLSH
from flowprep.llm.frames import skew_left_join
from flowprep.llm.graph import connected_components
from flowprep.llm.simhash import SimHash, build_block_masks, choose_block_count
from flowprep.llm.tiles import group_by_tile_pair
from flowprep.operators.lookups import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import setting


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    chain_edges = [(7 * n, 7 * n + 7) for n in range(300)]
    star_edges = [(10**6, 7 * n + 1) for n in range(300)]
    endpoints = 7 * np.random.default_rng(0).integers(-150, 150, (200, 2)) + 2
    random_edges = [(a, b) for a, b in endpoints.tolist() if a != b]
    edges = chain_edges + star_edges + random_edges + chain_edges[:9]
    components_df = connected_components(
        create_local_df(spark, edges, "node bigint, other bigint"), slab_links=150
    )
    assert dict(
        collect_by_id(components_df).values()
    ) == brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_skewed_bucket_is_split_and_each_pair_is_compared_once(spark):
    df = spark.range(130).selectExpr(
        "id AS node", "IF(id < 100, -1, id % 10) AS bucket"
    )
    side_aggs = (
        collect_list(when(col(side), col("node"))) for side in ("is_left", "is_right")
    )
    groups = [row[-2:] for row in group_by_tile_pair(df, 10).agg(*side_aggs).collect()]
    candidate_pairs = [
        pair
        for left, right in groups
        for pair in {(min(a, b), max(a, b)) for a in left for b in right if a != b}
    ]
    buckets = dict(df.collect())
    assert sorted(candidate_pairs) == [
        (a, b)
        for a, b in itertools.combinations(range(130), 2)
        if buckets[a] == buckets[b]
    ]
    assert max(len(left) for left, _ in groups) < 25


def test_skew_join_keeps_hot_and_null_keys_distributed(spark):
    df = spark.range(0, 3_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    lookup_df = (
        df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(count("*").alias("n_rows"), F.min("id").alias("first"))
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined = (
            skew_left_join(df, lookup_df, "key")
            .withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
    assert joined["first"].fillna(-9).tolist() == [
        (n, 1, -9)[n % 3] for n in range(3_000)
    ]
    assert joined.groupby(["key", "task"], dropna=False).size().max() <= 125


def test_simhash_groups_match_brute_force(spark):
    near_duplicates = [prose(n % 3, 600) + f" {prose(n, n % 7)}" for n in range(90)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                *[prose(9)] * 120,
                prose(9).upper(),
                prose(10, 70_000),
            ]
        )
    )
    docs = add_conflicting_columns(
        documents(spark, texts.items()), "node", "fingerprint", "key"
    )
    actual = collect_by_id(SimHash(tile_rows=8).groups(docs))
    fingerprints = {n: brute_force.simhash(text) for n, text in texts.items()}
    assert {n: row.fingerprint % 2**64 for n, row in actual.items()} == fingerprints
    expected = brute_force.find_hamming_components(fingerprints)
    assert {n: row.component_id for n, row in actual.items()} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values())) - 20


@pytest.mark.parametrize("n_blocks", [5, 6, 8])
def test_simhash_components_match_brute_force_for_any_block_count(spark, n_blocks):
    rng = random.Random(n_blocks)
    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = sorted(
        {
            *centres,
            *(
                c ^ sum(1 << b for b in rng.sample(range(64), 4 + c % 2))
                for c in centres
            ),
        }
    )
    nodes_df = spark.createDataFrame(
        pa.table({"node": np.array(fingerprints, np.uint64).view(np.int64)})
    )
    edges = [
        (a % 2**64, b % 2**64) for a, b in SimHash().links(nodes_df, n_blocks).collect()
    ]
    assert brute_force.find_connected_components(
        fingerprints, edges
    ) == brute_force.find_hamming_components(dict(zip(fingerprints, fingerprints)))


def make_clustered_fingerprints(seed, size):
    """Return distinct fingerprints that share the first of 5 blocks and form a dense cluster, chains and singletons."""
    rng = np.random.default_rng(seed)
    bits = (rng.random((size, 64)) < rng.uniform(0.02, 0.15, (size, 1))) & (
        np.arange(64) % 5 > 0
    )
    return rng.permutation(
        np.unique(np.packbits(bits, axis=1, bitorder="little").view("<i8"))
    )


@pytest.mark.parametrize("tile_rows", [300, 4_096])
def test_dense_cluster_matches_brute_force_with_bounded_edge_count(spark, tile_rows):
    signed_fingerprints = make_clustered_fingerprints(0, 2_000)
    edge_rows = (
        SimHash(tile_rows=tile_rows)
        .links(
            spark.createDataFrame(pa.table({"node": signed_fingerprints})), n_blocks=5
        )
        .collect()
    )
    fingerprints = signed_fingerprints.view(np.uint64).tolist()
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    expected = brute_force.find_hamming_components(
        dict(zip(fingerprints, fingerprints))
    )
    assert (
        brute_force.find_connected_components(fingerprints, edges) == expected
        and 50 < len(set(expected.values())) < len(fingerprints) / 2
    )
    assert len(edges) < 5 * len(fingerprints) * math.ceil(len(fingerprints) / tile_rows)


@pytest.mark.parametrize("seed", range(5))
def test_dense_tiles_are_connected_only_by_cross_tile_pairs(seed):
    left, right = np.array_split(make_clustered_fingerprints(seed, 1_500), 2)
    nodes = [*left.tolist(), *right.tolist()]
    pairs = [
        (a, b)
        for a in left.tolist()
        for b in right.tolist()
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    edges = SimHash().link_crowd(left, right).to_pydict()
    expected = brute_force.find_connected_components(nodes, pairs)
    assert dict(zip(edges["node"], edges["other"])) == {
        node: root for node, root in expected.items() if node != root
    }


def test_block_masks_bound_bucket_size_as_corpus_grows():
    for n_fingerprints in (10**3, 10**6, 10**9, 10**11):
        masks = build_block_masks(choose_block_count(n_fingerprints, 4), 4)
        assert (
            len(masks) <= 126
            and n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks)
            < 200
        )


def test_drop_duplicates_keeps_one_row_per_group(spark):
    a, b, c, d = map(prose, range(4))
    rows = [
        (2, a),
        (1, a),
        (1, a),
        (None, a),
        (1, b),
        (None, c),
        (None, c),
        (None, d),
        (6, None),
        (5, ""),
    ]
    deduplicated_df = SimHash().drop_duplicates(
        add_conflicting_columns(documents(spark, rows), "key", "component_id")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "lang",
        "key",
        "component_id",
        "odd.name",
    ]
    actual = [row[:2] for row in deduplicated_df.collect()]
    assert len(actual) == 5 and set(actual) == {
        (1, a),
        (1, b),
        (None, c),
        (None, d),
        (5, ""),
    }


def test_drop_duplicates_shuffles_text_column_once(spark, plain_tables, capsys):
    docs = spark.read.parquet(f"{plain_tables}/documents.parquet")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        SimHash().drop_duplicates(docs).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_embedding_groups_match_brute_force_with_many_cells_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(150, 24))
    near_duplicates = centres[
        np.r_[np.zeros(100, int), np.arange(100) % 40]
    ] + rng.normal(0, 0.15, (200, 24))
    vectors = dict(
        enumerate(
            [*centres.tolist(), *near_duplicates.tolist(), *[centres[1].tolist()] * 120]
        )
    )
    embeddings_df = add_conflicting_columns(
        make_embeddings_df(spark, vectors.items()), "vector", "kept", "digest"
    )
    actual = collect_by_id(
        CollisionCountingLSH(recall=0.99999, cell_rows=24).groups(embeddings_df)
    )
    assert {n: row[1:3] for n, row in actual.items()} == brute_force.find_cosine_links(
        vectors
    )
    assert all(row.kept == (n == row.component_id) for n, row in actual.items())


def test_collision_counts_match_brute_force():
    lsh, (queries, targets) = CollisionCountingLSH(), np.random.default_rng(0).integers(
        -128, 128, (2, 256, 32)
    )
    blocks = lsh.collisions(
        queries.astype(np.int8), targets.astype(np.int8), same=False
    )
    expected = (np.abs(queries[:, None] - targets) <= math.ceil(32 * lsh.reach)).sum(
        axis=2
    )
    assert np.array_equal(np.vstack([counts for *_, counts in blocks]), expected)


def test_shortlist_selects_only_candidate_vectors_and_assigns_each_to_one_cell(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(400, 256))
    vectors = [
        *base_vectors.tolist(),
        *(base_vectors[:20] + rng.normal(0, 0.1, (20, 256))).tolist(),
    ]
    nodes_df = make_embeddings_df(spark, enumerate(vectors)).selectExpr(
        "vec_id AS node", "1L AS n_rows", "embedding AS vector"
    )
    lsh = CollisionCountingLSH(cell_rows=30)
    cell_counts = {
        row.node: len(row.divisions) for row in lsh.shortlist(nodes_df).collect()
    }
    assert lsh.divisions(420)[0] > 5 and cell_counts == dict.fromkeys(
        [*range(20), *range(400, 420)], 1
    )


def test_recall_is_calibrated_at_threshold_with_no_matches_below_it(spark):
    rng, vectors = np.random.default_rng(1), []
    for cosine in [0.9501] * 600 + [0.9499] * 100:
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    actual = collect_by_id(
        CollisionCountingLSH(recall=0.9, cell_rows=200).groups(
            make_embeddings_df(spark, enumerate(vectors))
        )
    )
    assert 0.88 < np.mean([actual[n].n_links for n in range(1_200)]) < 1
    assert not any(actual[n].n_links for n in range(1_200, 1_400))


def test_embedding_groups_handle_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e300, 2e300]),
        (21, [1e-310, 2e-310]),
        (None, [1.0, 2.0]),
        (22, [1.0, 2.0, 0.0]),
    ]
    groups_df = CollisionCountingLSH().groups(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *valid_rows, *[(23, [-1.0, 0.0])] * 2]
        )
    )
    assert sorted(
        map(tuple, groups_df.collect()),
        key=lambda row: 99 if row[0] is None else row[0],
    ) == [
        *((n, 0, n, True) for n in range(12)),
        *[
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
        ],
        (None, 2, 20, False),
    ]
