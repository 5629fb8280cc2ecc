"""Tests for SimHash fingerprints, the pigeonring filter and near-duplicate grouping."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from skyledger.llm import buckets, queries, simhash
from skyledger.sources.scratch import SavedCopy
from tests.llm.corpus import (
    documents,
    are_conflicting_columns_preserved,
    reference_connected_components,
    make_edge_case_rows,
    make_random_text,
    table,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_groups_match_brute_force_comparison(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(component_ids.values())) < len(docs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.simhash_groups(spark, tiny_dir).collect()) == expected


def test_fingerprints_match_reference_for_short_tied_and_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a b c",
        "a b c d e",
        "A\x0bb\rc\nd",
        "É x\x1fy z",
        "a a a a a a b",
    ]
    fingerprints = documents(spark, texts).select(simhash.fingerprint("text")).collect()
    assert [value % 2**64 for (value,) in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("keyed_length", [1, 3, 5])
def test_every_four_bit_difference_has_key_with_viable_chain(keyed_length):
    ring = simhash.SegmentRing(4)
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], 4)],
        np.uint64,
    )
    is_found = np.zeros(len(differences), bool)
    for start in range(ring.segments):
        shares_key = np.any(
            [
                differences & np.uint64(mask) == 0
                for mask in ring.key_masks(start, keyed_length)
            ],
            0,
        )
        nodes = np.append(differences, np.uint64(0)).view(np.int64)
        are_linked = ring.pair_test(
            pa.table({"node": nodes, "start": np.full(len(nodes), start)})
        )
        candidates = np.flatnonzero(shares_key)
        is_found[candidates] |= are_linked(candidates, np.full(len(candidates), -1))
    assert is_found.all()


def test_chain_over_threshold_is_pruned_and_pair_matches_from_another_start():
    two_bits_in_second_segment = 0b11 << 14
    members = pa.table(
        {
            "node": [0, two_bits_in_second_segment] * 2 + [0b11111],
            "start": [0, 0, 2, 2, 2],
        }
    )
    are_linked = simhash.SegmentRing(4).pair_test(members)
    assert are_linked(np.array([0, 2, 2]), np.array([1, 3, 4])).tolist() == [
        False,
        True,
        False,
    ]


def test_key_length_grows_with_corpus_size():
    assert [
        simhash.SegmentRing(4).keyed_length(count)
        for count in (10, 10**7, 10**9, 10**11)
    ] == [3, 3, 4, 5]


@pytest.mark.parametrize(
    ("max_distance", "keyed_length"), [(4, None), (4, 1), (1, None)]
)
def test_clustering_many_near_duplicates_matches_reference(
    spark, max_distance, keyed_length
):
    rng = random.Random(3)
    nodes = {
        sum(1 << bit for bit in rng.sample(range(50), rng.randint(0, 7)))
        for _ in range(900)
    }
    fingerprints = {value: value for value in nodes}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    with simhash.cluster_fingerprints(
        table(spark, "node long", zip(nodes)), max_distance, keyed_length
    ) as components:
        assert dict(components.collect()) == {
            node: root for node, root in component_ids.items() if node != root
        }


def test_deduplication_keeps_lowest_id_per_group(spark):
    original = make_random_text(1, 3000)
    docs = documents(
        spark,
        [
            make_random_text(2, 50),
            original + " more",
            original,
            original.upper().replace("É", "é"),
        ],
    )
    assert sorted(
        row.doc_id for row in simhash.drop_near_duplicates(docs).collect()
    ) == [0, 1]


def test_texts_are_shuffled_only_once(spark, tiny_dir, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    simhash.drop_near_duplicates(
        queries.read_table(spark, tiny_dir, "documents")
    ).explain()
    num_text_and_key_shuffles = 2
    assert capsys.readouterr().out.count("Exchange") == num_text_and_key_shuffles


def test_exploded_fingerprint_keys_are_never_broadcast(spark, monkeypatch, capsys):
    plans = []

    def explain_and_save(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return SavedCopy(df)

    monkeypatch.setattr(buckets, "SavedCopy", explain_and_save)
    groups = simhash.find_near_duplicate_groups(
        documents(spark, [make_random_text(seed % 3, 50) for seed in range(6)])
    )
    assert sorted(row.component_id for row in groups.collect()) == [0, 0, 1, 1, 2, 2]
    plans_with_explode = [plan for plan in plans if "Generate" in plan]
    assert plans_with_explode and not any(
        "Broadcast" in plan for plan in plans_with_explode
    )


def test_edge_case_rows_are_grouped(odd_docs):
    groups = simhash.find_near_duplicate_groups(odd_docs).collect()
    assert len(groups) == len(make_edge_case_rows())
    assert {
        (row.doc_id, row.component_id)
        for row in groups
        if row.doc_id != row.component_id
    } == {
        (4, 3),
        (5, 3),
        (None, 3),
    }


def test_deduplication_keeps_one_edge_case_row_per_group(odd_docs):
    deduplicated_docs = simhash.drop_near_duplicates(odd_docs)
    rows = deduplicated_docs.collect()
    assert (
        deduplicated_docs.columns == odd_docs.columns
        and are_conflicting_columns_preserved(rows)
    )
    assert sorted((row.doc_id for row in rows), key=str) == [
        -(2**63),
        1,
        2,
        2,
        3,
        6,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []
