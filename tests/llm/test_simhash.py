import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from fenceline.llm import queries
from fenceline.llm.components import connected_components
from fenceline.llm.hamming import HammingIndex, find_close_pairs
from fenceline.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text, table
from tests.support import sorted_rows


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    original = generate_text(1, 900).split()
    variants = [
        (i, " ".join(original[: 20 * i] + ["changed"] + original[20 * i + 1 :]))
        for i in range(1, 40)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *variants,
        (50, "One"),
        (51, "one\ttwo"),
        (52, "ONE  two"),
        (53, "a b c d"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    groups = brute_force.components(
        {bits for _, bits in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    assert max(map(len, groups)) > 10
    expected = [
        (doc_id, f"{bits:016x}", min_doc_id, doc_id == min_doc_id)
        for group in groups
        for min_doc_id in [
            min(
                (doc_id for doc_id, bits in fingerprints if doc_id and bits in group),
                default=None,
            )
        ]
        for doc_id, bits in fingerprints
        if bits in group
    ]
    assert Counter(
        sorted_rows(queries.near_duplicate_groups(spark, str(tmp_path)))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "index",
    [
        HammingIndex(),
        HammingIndex(max_bucket=3),
        HammingIndex(3, 2),
        HammingIndex(2, 5),
        HammingIndex(1, 1),
    ],
    ids=["default", "crowded", "three bits", "more segments than bits", "one segment"],
)
def test_finds_each_close_pair_exactly_once(spark, index):
    rng = random.Random(3)
    positions = [0, 1, 20, 30, 31, 32, 33, 50, 62, 63]
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    hashes = {
        rng.choice(centres)
        ^ sum(1 << i for i in rng.sample(positions, rng.randint(0, 4)))
        for _ in range(300)
    }
    close_pairs = [
        pair
        for pair in combinations(hashes, 2)
        if (pair[0] ^ pair[1]).bit_count() <= index.max_distance
    ]
    pairs_df = find_close_pairs(
        table(spark, "fingerprint bigint", [(signed(bits),) for bits in hashes]), index
    )
    assert sorted(map(sorted, sorted_rows(pairs_df))) == sorted(
        sorted(map(signed, pair)) for pair in close_pairs
    )


def test_probes_are_not_auto_broadcast(spark, plan_of):
    assert "Broadcast" not in plan_of(
        find_close_pairs(spark.range(9).toDF("fingerprint"))
    )


def test_connected_components_separates_chain_star_and_pair(spark):
    edges = [*pairwise(range(60)), *((100, leaf) for leaf in range(101, 200)), (-1, -2)]
    roots_df = connected_components(table(spark, "left bigint, right bigint", edges))
    components = roots_df.groupBy("root").agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        [-2, -1],
        list(range(60)),
        list(range(100, 200)),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in sorted_rows(deduplicated_df)] == [
        None,
        -6,
        -5,
        -5,
        -4,
        -3,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
