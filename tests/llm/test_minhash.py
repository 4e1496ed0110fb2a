"""Near copies by shingle sets against a comparison of every pair of documents."""

from __future__ import annotations

import random

import numpy as np

from geopulse.llm import minhash

SCHEMA = "doc_id bigint, text string, node string, slots int"


def _shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _direct(docs: list[tuple]) -> set[tuple]:
    sets = [_shingles(text) for _, text, *_ in docs]
    root = list(range(len(docs)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[top(i)] = top(j)
    least: dict[int, int] = {}
    for i, (doc_id, *_) in enumerate(docs):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return {(doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, *_) in enumerate(docs)}


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    docs: list[tuple] = []
    # Made-up texts: chains of edited copies, many of them near the limit of similarity.
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([3, 12, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            docs.append((len(docs) * 7 % 1009, " ".join(text), "x", 1))
            for _ in range(rng.choice([1, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs += [(2000, None, None, None), (2001, "", "x", 1), (2002, " \t", "x", 1), (2003, docs[0][1].upper(), "x", 1), (2004, docs[0][1], "x", 1)]
    docs += [(2005, " ".join(rng.choices(words, k=200_000)), "x", 1)]
    monkeypatch.setattr(minhash, "BLOCK_ROWS", 3)
    found = {tuple(row) for row in minhash.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == _direct(docs)
    assert len({component for *_, component in found}) < len(docs) - 20


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(1)
    for size in (20, 2000):
        drawn = [np.unique(rng.integers(0, 2**63, size * 2).astype(np.uint64)) for _ in range(300)]
        pairs = [(part[: size * 3 // 2], part[size // 2 :]) for part in drawn]
        a, b = (minhash.signatures([pair[side] for pair in pairs]) for side in (0, 1))
        agreement = (a == b).mean(axis=1)
        assert abs(agreement.mean() - 0.5) < 0.02
        # Independent hashes would vary by 0.055.
        assert agreement.std() < 0.06


def test_rows_without_an_id_or_with_equal_ids(spark):
    text = "one two three four five six"
    docs = [(None, text, "x", 1), (5, text, "x", 1), (5, "other", "x", 1), (None, "alone here", "x", 1), (4, text, "x", 1), (4, text, "x", 1)]
    found = minhash.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 4), (5, 2, 4), (5, 1, 5), (None, 1, None), (4, 2, 4), (4, 2, 4)], key=str)
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
