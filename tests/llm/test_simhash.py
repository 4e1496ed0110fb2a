"""Fingerprints, codeword keys and groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from geopulse.llm import simhash
from geopulse.operators import components


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def grouped(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_every_close_pair_shares_a_key():
    random.seed(5)
    for bits in (0, 1, 2, 3, 4) * 400:
        a = random.getrandbits(64)
        b = a
        for bit in random.sample(range(64), bits):
            b ^= 1 << bit
        keys, rows = simhash.codeword_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_groups_match_brute_force(spark):
    random.seed(9)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "a b c", "A\tb c", "é É x"]
    for _ in range(40):
        base = random.choices(words, k=400)
        for _ in range(random.randint(1, 25)):
            near = list(base)
            near[random.randrange(400)] = "changed" + str(random.randrange(9))
            texts.append(" ".join(near))
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as fingerprint", "2 as root").repartition(4)
    prints = {doc_id: slow_fingerprint(text) for doc_id, text in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = grouped(links, list(prints))
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(set(expected.values())) < len(rows) - 100
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b c")], "doc_id bigint, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == sorted([(None, 3), (3, 3), (3, 3), (None, None)], key=repr)


def test_long_runs_give_a_spanning_tree():
    values = np.arange(64, dtype=np.int64)
    links = simhash.links_of_sorted(np.zeros(64, np.int64), values, 1)
    assert len(links) == 63
    assert set(grouped([tuple(map(int, x)) for x in links], list(range(64))).values()) == {0}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, None), (300, 300)]
    found = components.connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)}
