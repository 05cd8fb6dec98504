"""Test SimHash fingerprints and connected components against brute-force Python references."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from shelfcast.llm import queries, simhash
from shelfcast.llm.simhash import add_components, add_simhash, drop_simhash_duplicates
from shelfcast.operators import lookup
from tests.llm.made_up import DOCS_SCHEMA, documents, collect_sorted, generate_text
from tests.made_up import frame

SIMHASH_SCHEMA = "doc_id long, simhash long"


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius=3):
    roots = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and roots[
            a
        ] != roots[b]:
            low, high = sorted([roots[a], roots[b]])
            roots = [low if root == high else root for root in roots]
    return roots


def signed(value):
    return value - (value >> 63 << 64)


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\tTWO ",
        "a b c",
        "a b c d",
        "É é\xa0x \x1c y",
        "a " * 50,
    ]
    texts += [generate_text(1, 70_000), generate_text(2, 30), generate_text(2, 30)]
    rows = collect_sorted(
        add_simhash(documents(spark, texts).withColumn("simhash", lit("old")))
    )
    assert [row.simhash for row in rows] == [
        signed(reference_simhash(text)) for text in texts
    ]


@pytest.mark.parametrize(
    ("radius", "shard_bits"), [(3, 8), (3, 13), (0, 8), (1, 8), (4, 5)]
)
def test_components_match_brute_force(spark, monkeypatch, radius, shard_bits):
    monkeypatch.setattr(simhash, "MIN_SHARD_BITS", shard_bits)
    rng, fingerprints = random.Random(radius), [0, 2**64 - 1, 2**63]

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    for n in range(120):
        fingerprints += [base := rng.getrandbits(64), flip_bits(base, n % 6)]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], rng.choice([2, 3, 3, 3, 4])))
    fingerprints += [
        flip_bits(fingerprints[5], rng.randrange(6), range(0, 64, 4))
        for _ in range(300)
    ]
    rng.shuffle(fingerprints)
    df = frame(spark, SIMHASH_SCHEMA, list(enumerate(map(signed, fingerprints))))
    rows = collect_sorted(add_components(df, radius=radius))
    expected = reference_connected_components(fingerprints, radius)
    assert [row.component_id for row in rows] == expected
    assert [row.component_size for row in rows] == list(map(expected.count, expected))


def test_flip_masks_are_unique_and_grouped_into_few_routes():
    masks_by_route = simhash._flip_masks_by_route(2, 8)
    masks = [
        mask for route_masks in masks_by_route.values() for mask in route_masks.tolist()
    ]
    assert (len(masks_by_route), len(masks), len(set(masks))) == (37, 2081, 2081)
    assert max(mask.bit_count() for mask in masks) == 2


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_handles_null_ids_null_fingerprints_and_column_name_collisions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, None), (2, None), (3, 0b111), (3, 0b111), (None, 0), (None, -1)]
    colliding_cols = dict.fromkeys(["key", "node", "component_id"], lit("mine"))
    result = add_components(
        frame(spark, SIMHASH_SCHEMA, rows).withColumns(colliding_cols)
    ).collect()
    components = {
        (row.doc_id, row.simhash): (row.component_id, row.component_size)
        for row in result
    }
    assert [components[row] for row in rows] == [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (3, 3),
        (None, 1),
    ]
    assert [(row.key, row.node) for row in result] == [("mine", "mine")] * 6


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        (0, None),
        (1, ""),
        (2, f"{long_text} more"),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = frame(spark, DOCS_SCHEMA, [*rows, (None, "no id"), (None, "nor here")])
    docs = docs.withColumn("simhash", lit("mine"))
    deduplicated = collect_sorted(drop_simhash_duplicates(docs))
    assert [row.doc_id for row in deduplicated] == [0, 2, 4, None, None]
    assert {row.simhash for row in deduplicated} == {"mine"}
    assert drop_simhash_duplicates(docs.limit(0)).count() == 0


def test_corpus_components_match_brute_force(spark, small):
    docs = collect_sorted(queries.read_corpus_table(spark, small.folder, "documents"))
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    expected = [
        (f"{fingerprint:016x}", docs[root].doc_id)
        for fingerprint, root in zip(
            fingerprints, reference_connected_components(fingerprints)
        )
    ]
    rows = collect_sorted(queries.simhash_components(spark, small.folder))
    assert [(row.fingerprint, row.component_id) for row in rows] == expected
