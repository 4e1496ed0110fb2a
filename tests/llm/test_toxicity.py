"""Toxicity field: messages against enumeration, and accuracy on held-out documents. All words are made up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from geopulse.llm import toxicity


def enumerated(weights: list[float], field: toxicity.Field) -> list[float]:
    moves = {(0, 0): 0.0, (0, 1): field.start, (1, 0): field.stop, (1, 1): field.stay}
    total, toxic = 0.0, [0.0] * len(weights)
    for tags in itertools.product((0, 1), repeat=len(weights)):
        score = sum(w for w, tag in zip(weights, tags, strict=True) if tag) + sum(moves[pair] for pair in itertools.pairwise(tags))
        total += math.exp(score)
        toxic = [t + tag * math.exp(score) for t, tag in zip(toxic, tags, strict=True)]
    return [t / total for t in toxic]


def test_marginals_match_enumeration():
    field = toxicity.Field(np.zeros(1), 0.0, 0.4, -0.7, 1.1)
    sequences = [[0.3], [], [-1.0, 2.0, 0.5, -0.2], [1.5, -2.0], [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]]
    flat = np.array([w for s in sequences for w in s])
    got = toxicity.word_probabilities(flat, np.array([len(s) for s in sequences]), field)
    assert np.allclose(got, [p for s in sequences for p in enumerated(s, field)])


def made_up(seed: int, n: int) -> list[tuple[int, str | None, int]]:
    random.seed(seed)
    plain = ["".join(random.choices("aeioustnr", k=5)) for _ in range(400)]
    rows = []
    for i in range(n):
        words = random.choices(plain, k=random.randint(3, 60))
        bad = i % 4 == 0
        for _ in range(2 * bad):
            words.insert(random.randrange(len(words)), random.choice(("grompf", "blurgh")) + random.choice(("en", "er", "!", "")))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_documents_are_recognised(spark):
    rows = made_up(1, 600)
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (None, None), (9000, "")], "doc_id bigint, text string").selectExpr("*", "5 as toxic")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id bigint, toxic int")
    field = toxicity.train(docs, labels.union(spark.createDataFrame([(None, 1), (5, None), (1, 0)], "doc_id bigint, toxic int")))
    got = {r.doc_id: r for r in toxicity.with_toxicity(docs, field).collect()}
    held_out = [(i, y) for i, _, y in rows if not i % 3]
    assert sum((got[i].toxicity.score >= 0.3) == bool(y) for i, y in held_out) >= 0.97 * len(held_out)
    assert got[None].toxicity.score == got[9000].toxicity.score == 0.0
    spans = [(got[i].text, got[i].toxicity.spans) for i, y in held_out if y]
    words = {text[a:b][:6] for text, at in spans for a, b in zip(at[::2], at[1::2], strict=True)}
    assert words == {"grompf", "blurgh"}


def test_no_labels_give_low_scores(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    field = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.with_toxicity(docs, field).first().toxicity.score < 0.01
    assert toxicity.with_toxicity(docs.limit(0), field).count() == 0


def test_spans_of_a_long_text_count_characters():
    text = "é bad, 東京 " * 300_000
    spans = toxicity.toxic_spans(text.encode(), np.tile([0.0, 1.0, 0.0], 300_000))
    assert len(spans) == 600_000 and spans[:4] == [2, 5, 12, 15]
    assert text[spans[-2] : spans[-1]] == "bad"
