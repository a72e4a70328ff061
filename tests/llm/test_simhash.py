"""Check SimHash fingerprints, the Gray-code index and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from silverpay.llm.components import connected_components
from silverpay.llm.gray_index import find_near_duplicate_edges
from silverpay.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples


def reference_fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def reference_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return reference_roots(
        [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprint_matches_reference(length):
    texts = [
        "",
        " \x0b",
        "One",
        "a B",
        "É x\x1cy z\x85 W",
        "a b " * 9,
        generate_text(1, 33_000),
    ]
    for text in texts:
        assert fingerprint(text.encode(), length) % 2**64 == reference_fingerprint(
            text, length
        )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 4096), (3, 3), (1, 50), (6, 50), (0, 50)]
)
def test_index_yields_same_components_as_brute_force(spark, distance, page_size):
    rng = random.Random(distance)
    codes = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))}
    for code in sorted(codes):
        codes.add(
            code
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
        )
    cluster_center = rng.getrandbits(64)
    codes |= {
        cluster_center ^ sum(1 << bit for bit in rng.sample(range(20, 44), 4))
        for _ in range(300)
    }
    unsigned_rows = list(enumerate(rng.sample(sorted(codes), len(codes))))

    signed_rows = [(n, (code + 2**63) % 2**64 - 2**63) for n, code in unsigned_rows]
    edges_df = find_near_duplicate_edges(
        make_df(spark, signed_rows, "id long, fingerprint long"),
        distance,
        page_size=page_size,
    )
    assert reference_roots(collect_tuples(edges_df)) == reference_components(
        unsigned_rows, distance
    )


def test_connected_components_merge_across_groups(spark):
    nodes = random.Random(0).sample(range(1000), 400)
    chain = zip(nodes[:100], nodes[1:101])
    star = ((nodes[200], leaf) for leaf in nodes[201:])
    edges = [(max(edge), min(edge)) for edge in (*chain, *star)]
    components_df = connected_components(
        make_df(spark, edges, "node long, root long"), group_size=80
    )
    assert collect_tuples(components_df) == sorted(reference_roots(edges).items())


def test_finds_and_drops_near_duplicates_among_edge_case_documents(spark):
    long_text = generate_text(1, 3000)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, f"{long_text.upper()} {generate_text(n, 1 + n)}")
            for n in range(12)
        ),
    ]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = reference_components([row for row in fingerprints if row[0] is not None], 3)
    assert len({code for doc_id, code in fingerprints if roots.get(doc_id) == 100}) > 1

    input_df = with_clashing_columns(documents(spark, rows))
    assert Counter(
        collect_tuples(find_near_duplicates(input_df).drop("text_hash"))
    ) == Counter(
        (doc_id, f"{code:016x}", roots.get(doc_id, doc_id))
        for doc_id, code in fingerprints
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == {
        r[:2]: 1 for r in rows if r[0] not in roots
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
