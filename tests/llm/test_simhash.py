import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm import covering
from skyledger.llm.covering import TileSize, replicate_to_anchors, find_spanning_edges
from skyledger.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.builders import make_df, values
from tests.llm.samples import create_docs_df, make_edge_case_rows, generate_text


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    shingles = (" ".join(words[start : start + 4]).encode() for start in starts)
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_pairs_within_distance(fingerprints, max_distance: int):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def flip_random_bits(rng: random.Random, fingerprint: int, n_bits: int) -> int:
    unsigned = fingerprint % 2**64 ^ sum(
        1 << bit for bit in rng.sample(range(64), n_bits)
    )
    return unsigned - 2**64 * (unsigned >> 63)


def create_fingerprints_df(spark, fingerprints):
    return make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a B\tc", "a b c d e", "É é   \x1c x y", "a a a a a a a b"],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 4) == reference_simhash(text)


def test_replicates_fingerprint_to_anchors_within_radius_with_one_resident_per_half(
    spark,
):
    fingerprint = -0x1234_5678_9ABC_DEF1
    expected = []
    for half, radius in enumerate((3, 2)):
        word = fingerprint >> 32 * half & 2**31 - 1
        for bits in (
            bits for n in range(radius + 1) for bits in combinations(range(31), n)
        ):
            candidate = word ^ sum(1 << bit for bit in bits)
            if not np.bitwise_xor.reduce(
                [bit + 1 for bit in range(31) if candidate >> bit & 1]
            ):
                expected.append((candidate + (half << 31), len(bits) <= 1))
    actual = values(
        replicate_to_anchors(create_fingerprints_df(spark, [fingerprint]), 4),
        "anchor",
        "resident",
    )
    assert (
        actual == sorted(expected)
        and sum(is_resident for _, is_resident in actual) == 2
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_spanning_edges_give_same_components_as_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(400):
        base = flip_random_bits(rng, 0, 32)
        fingerprints |= {
            base,
            flip_random_bits(rng, base, distance + rng.choice([0, 0, 1])),
        }
    edges = values(
        find_spanning_edges(
            create_fingerprints_df(spark, fingerprints), distance, TileSize()
        )
    )
    reference_edges = find_pairs_within_distance(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_skewed_anchor_is_split_without_changing_components(spark, setting):
    rng = random.Random(1)
    tile_size = TileSize(residents=32, visitors=64)
    fingerprints = {
        rng.getrandbits(22) << 32 | rng.choice([0, 0, 3]) for _ in range(900)
    }
    fingerprints_df = create_fingerprints_df(spark, fingerprints)
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "501"):
        edges = values(find_spanning_edges(fingerprints_df, 4, tile_size))
    expected = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert (
        reference_connected_components(fingerprints, edges) == expected
        and 50 < len(expected) < 800
    )

    tiled_df = covering._assign_tiles(
        replicate_to_anchors(fingerprints_df, 4),
        covering._plan_skew_grids(fingerprints_df, 4, tile_size),
    )
    assert tiled_df.groupBy("group").count().agg(F.max("count")).first()[0] < 160


def test_groups_match_brute_force_for_edge_case_rows_and_near_duplicates(
    spark, setting
):
    rng = random.Random(2)
    words = generate_text(rng, 1_500).split(" ")
    rows = make_edge_case_rows() + [
        (500 + i, "the same notice everywhere") for i in range(40)
    ]
    for i in range(60):
        words[rng.randrange(len(words))] = "edit"
        rows.append((200 - i, " ".join(words)))

    doc_fingerprints = [
        (doc_id, reference_simhash(text or "")) for doc_id, text in rows
    ]
    unique_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = reference_connected_components(
        unique_fingerprints, find_pairs_within_distance(unique_fingerprints, 4)
    )
    assert any(
        len(find_pairs_within_distance(group, 4))
        < len(find_pairs_within_distance(group, 64))
        for group in groups
    )
    canonical_ids = {
        group: min(
            (n for n, value in doc_fingerprints if value in group and n is not None),
            default=None,
        )
        for group in groups
    }
    expected = [
        (n, value, canonical_ids[g])
        for n, value in doc_fingerprints
        for g in groups
        if value in g
    ]

    docs_df = create_docs_df(
        spark, rows, "fingerprint", "component_id", "_key", "_salt"
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = values(near_duplicate_groups(docs_df))
    assert Counter(
        (n, value % 2**64, canonical_id) for n, value, canonical_id in actual
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(values(deduplicated_df, "doc_id", "_key")) == Counter(
        (n, "mine") for n in canonical_ids.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()
