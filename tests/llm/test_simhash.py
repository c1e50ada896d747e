import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyfall.functions.frames import create_small_dataframe
from tallyfall.llm import queries
from tallyfall.llm.components import find_component_roots
from tallyfall.llm.simhash import link_similar_fingerprints, drop_near_duplicates
from tests.llm.corpus import assert_same_rows, make_documents_df, generate_text


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_reference(spark, mixed_dir, mixed_documents):
    rows = [(doc_id, reference_simhash(text or "")) for doc_id, text in mixed_documents]
    fingerprints = {fingerprint for _, fingerprint in rows}
    component_by_node = find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    )

    def get_group_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in component_by_node[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_group_id(fingerprint))
        for doc_id, fingerprint in rows
    ]
    assert_same_rows(queries.simhash_groups(spark, mixed_dir), expected)


@pytest.mark.parametrize(
    ("distance", "max_list"), [(4, 2048), (4, 12), (7, 30), (0, 2048)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_list
):
    rng = random.Random(distance)

    def flip_bits(centre, positions):
        return centre ^ sum(
            1 << bit for bit in rng.sample(positions, rng.randint(0, 6))
        )

    small_clusters = [
        flip_bits(centre, range(64))
        for centre in [rng.getrandbits(64) for _ in range(40)]
        for _ in range(8)
    ]
    large_clusters = [flip_bits(2**64 - 1, range(40, 64)) for _ in range(120)] + [
        flip_bits(0, range(0, 64, 3)) for _ in range(200)
    ]
    fingerprints = set(
        np.array(small_clusters + large_clusters, np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_similar_fingerprints(fingerprints_df, distance, max_list).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_finds_component_roots_in_path_star_and_random_graphs(shuffling_spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 900) if leaf != 500),
    ]
    edges += [rng.sample(range(1000, 1100), 2) for _ in range(70)]
    edges_df = create_small_dataframe(
        shuffling_spark,
        [(max(edge), min(edge)) for edge in edges],
        "node long, other long",
    )
    component_by_node = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(find_component_roots(edges_df), expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    rows = [
        (5, text + " more"),
        (3, text),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, " "),
        (None, unique_text),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, rows)),
        [(3, text), (7, other_text), (8, None), (None, unique_text)],
    )


def test_drop_near_duplicates_shuffles_text_once(shuffling_spark, mixed_dir, capsys):
    drop_near_duplicates(
        queries.read_table(shuffling_spark, mixed_dir, "documents")
    ).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", capsys.readouterr().out)) == 1
