"""The partial-matching model: base scores against a direct count, and probabilities that add up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.llm import ppm


def test_base_scores_match_a_direct_count(spark):
    random.seed(4)
    texts: list[str | None] = [" ".join(random.choices(["the", "The", "Éa", "éa", "thorn", "a", "x1", "and"], k=random.randrange(1, 30))) for _ in range(40)]
    texts += [None, "", " \t\n", "only\x0bhere once", "w" * 3000]
    rows = [*enumerate(texts), (None, "the end"), (3, "the end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as word", "2 as `row`").repartition(3)
    scores = ppm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()

    def tokens(text: str | None) -> list[str]:
        return ["".join(c.lower() if c.isascii() else c for c in word) for word in (text or "").split()] + ["\n"]

    seen = Counter(token for doc_id, text in rows if doc_id is not None and doc_id % 5 != 1 for token in tokens(text))
    total = seen.total() + 0.5 * (len(seen) + 1)
    expected = []
    for doc_id, text in rows:
        words = tokens(text)
        base = sum(math.log10((seen[word] + 0.5) / total) for word in words)
        expected.append((doc_id, len(words), sum(seen[word] > 0 for word in words), seen.total(), round(base, 6)))
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scores]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r.score < 0 for r in scores)
    assert ppm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def direct_scores(learnt: list[str], texts: list[str]) -> list[float]:
    """log10 probabilities from dictionaries of all contexts."""

    def steps(text: str) -> list[tuple[bytes, int]]:
        data = b" " * ppm.ORDER + b"".join(word + b" " for word in [*text.encode().lower().split(), b""])
        return [(data[i - ppm.ORDER : i], data[i]) for i in range(ppm.ORDER, len(data))]

    levels = [Counter(step for text in learnt for step in steps(text))]
    for _ in range(ppm.ORDER):
        levels.append(Counter((context[1:], byte) for context, byte in levels[-1]))
    followers: dict[bytes, dict[int, int]] = {}
    for level in levels:
        for (context, byte), n in level.items():
            followers.setdefault(context, {})[byte] = n

    def excluding(context: bytes, byte: int, ruled_out: frozenset[int] = frozenset()) -> float:
        known = followers.get(context, {})
        there = {other: n for other, n in known.items() if other not in ruled_out}
        if byte in there:
            return (there[byte] - ppm.ESCAPE) / sum(there.values())
        escape = ppm.ESCAPE * len(there) / sum(there.values()) if there else 1
        ruled_out |= known.keys()
        return escape * (excluding(context[1:], byte, ruled_out) if context else 1 / (256 - len(ruled_out)))

    def blended(context: bytes, byte: int) -> float:
        before = blended(context[1:], byte) if context else 1 / 256
        there = followers.get(context, {})
        if not there:
            return before
        own = there[byte] - ppm.BLEND if byte in there else 0
        return (own + ppm.BLEND * len(there) * before) / sum(there.values())

    def probability(context: bytes, byte: int) -> float:
        return ppm.EXCLUDING * excluding(context, byte) + (1 - ppm.EXCLUDING) * blended(context, byte)

    for chance in (excluding, blended):
        assert sum(chance(b"n the"[-ppm.ORDER :], byte) for byte in range(256)) == pytest.approx(1)
    return [sum(math.log10(probability(*step)) for step in steps(text)) for text in texts]


def test_scores_match_a_direct_count_of_contexts(spark, monkeypatch):
    random.seed(5)
    texts = [" ".join(random.choices(["the", "then", "Éa", "in", "thorn", "a", "x1", "漢字"], k=random.randrange(0, 30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    expected = direct_scores([text for i, text in enumerate(texts) if i % 5 != 1], texts)
    monkeypatch.setattr(ppm, "SLICE_BYTES", 700)
    got = {row.doc_id: row.score for row in ppm.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected)


def test_the_order_of_words_counts(spark):
    random.seed(6)
    words = ["".join(random.choices("abcdefgh", k=4)) for _ in range(60)]
    passage = " ".join(words)
    shuffled = " ".join(random.sample(words, len(words)))
    docs = spark.createDataFrame([(0, passage), (1, passage), (2, shuffled)], "doc_id bigint, text string")
    copied, other = (row.score for row in ppm.score_texts(docs, F.col("doc_id") == 0).filter("doc_id > 0").orderBy("doc_id").collect())
    assert copied > other + 10


def test_held_out_texts_score_above_word_frequencies(spark):
    random.seed(8)
    # Made-up vocabularies of two languages, each with its own article.
    languages = [("the", [f"house{i}" for i in range(60)]), ("der", [f"haus{i}" for i in range(60)])]
    texts = []
    for doc_id in range(200):
        article, nouns = languages[doc_id % 2]
        texts.append((doc_id, " ".join(f"{article} {random.choice(nouns)}" for _ in range(30))))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    held_out = ppm.score_texts(docs, F.col("doc_id") % 5 != 1).filter("doc_id % 5 = 1").collect()
    assert len(held_out) == 40
    assert all(row.score > row.base_score for row in held_out)


def test_equal_strings_of_a_block_are_looked_up_once(monkeypatch):
    random.seed(9)
    texts = [b" ".join(random.choices([b"the", b"Then", b"in", b"\xc3\xa9a", b"thorn"], k=random.randrange(0, 300))) for _ in range(50)]
    strings = np.unique(np.concatenate([ppm.strings_of(block) for block in ppm.blocks_of(texts)]))
    scores = -np.arange(1.0, len(strings) + 1)
    looked_up = []

    class Scores:
        def __getitem__(self, places):
            looked_up.append(places)
            return scores[places]

    monkeypatch.setattr(ppm, "SORTED_BYTES", 5_000)
    blocks = list(ppm.blocks_of(texts))
    assert len(blocks) > 3
    got = np.concatenate([ppm.text_scores(block, strings, Scores()) for block in blocks])
    expected = [scores[np.searchsorted(strings, ppm.strings_of([text]))].sum() for block in blocks for text in block]
    assert len(expected) == len(texts)
    assert got == pytest.approx(expected)
    assert len(looked_up) == len(blocks)
    assert all(len(np.unique(places)) == len(places) for places in looked_up)


def test_common_words_fit_their_limit():
    assert ppm.lowest_common_band({0: 50, 16: 7, 40: 3}, most=10) == 16
    assert ppm.lowest_common_band({0: 50, 16: 7, 40: 3}, most=60) == 0
    assert ppm.lowest_common_band({5: 11}, most=10) == 6
    assert ppm.lowest_common_band({}) == 1
