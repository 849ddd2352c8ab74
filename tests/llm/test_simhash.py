import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from monthcast.llm.components import connected_components
from monthcast.llm.queries import simhash_groups
from monthcast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from monthcast.sources.small import create_small_df
from tests.llm.corpora import documents, generate_random_text, make_rows_with_edge_cases


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_connected_components(edges):
    """Map each node in the edge list to its connected component, by brute force."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


def compute_expected_groups(rows):
    fingerprints = [simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = find_connected_components(edges)
    member_ids = [
        {rows[member][0] for member in components.get(i, [i])} - {None}
        for i in range(len(rows))
    ]
    return Counter(
        (row[0], fp, min(ids, default=None))
        for row, fp, ids in zip(rows, fingerprints, member_ids, strict=True)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_link_fingerprints_yields_same_components_as_all_pairs(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(6):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample([*range(10), 62, 63], rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    df = create_small_df(
        spark, "fingerprint long", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )
    edges = [(a % 2**64, b % 2**64) for a, b in link_fingerprints(df, radius).collect()]
    assert len(edges) == len(set(edges))
    assert find_connected_components(edges) == find_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    )


def test_connected_components_handles_path_and_star_graphs_across_partitions(spark):
    edges = [(node, node + 1) for node in range(500)] + [
        (-1, leaf) for leaf in range(1000, 1300)
    ]
    edges += [(-5, -6), (-6, -5)]
    actual = connected_components(
        create_small_df(spark, "a long, b long", [*edges, (7000, 7000)]).repartition(7)
    ).collect()
    assert len(actual) == len(find_connected_components(edges))
    assert find_connected_components(actual) == find_connected_components(edges)


def test_groups_match_brute_force(spark):
    base_text = generate_random_text(1, 3000)
    variants = [
        f"{base_text} {generate_random_text(2, n_words)}"
        for n_words in range(0, 120, 4)
    ]
    rows = make_rows_with_edge_cases(
        [
            *variants,
            base_text.upper(),
            "É x",
            "é x",
            *(generate_random_text(seed, 30) for seed in range(5)),
        ]
    )
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == compute_expected_groups(rows)
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 2


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text_a, text_b, text_c = (generate_random_text(seed, 40) for seed in range(3))
    rows = [(None, text_a), (5, text_a), (5, text_a), (9, text_a.upper()), (5, text_b)]
    rows += [(None, text_c), (None, text_c), (3, None), (4, "")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    expected_df = documents(
        spark, [(5, text_a), (5, text_b), (None, text_c), (3, None)]
    )
    assert Counter(deduplicated_df.collect()) == Counter(expected_df.collect())
    assert deduplicated_df.columns == expected_df.columns


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_returns_unsigned_hex_fingerprints(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in compute_expected_groups(rows)
    }
    assert set(simhash_groups(spark, f"{data_root}/sf0.001").collect()) == expected
