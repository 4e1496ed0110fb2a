"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from geopulse.llm import spelling

SCHEMA = "doc_id bigint, text string, word string"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _direct(docs: list[tuple], every: int) -> set[tuple]:
    counts: Counter[str] = Counter()
    for doc_id, text, _ in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda letter: letter[0].lower(), word)
            chance = crc32(f"{doc_id}:{word}".encode())
            if chance % every == 0:
                word = word[: chance % len(word)] + word[chance % len(word) + 1 :]
            counts[word] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if _one_edit(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    rows = set()
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, words[word], len(near[word]), form[word] and words[form[word]]))
    return rows


def test_variants_match_a_direct_comparison(spark):
    rng = random.Random(11)
    # Made-up words over few letters, so that many are one edit apart; some are long or have accents.
    stems = ["".join(rng.choice("abÀé") for _ in range(rng.choice([6, 7, 8, 13]))) for _ in range(40)]
    weights = [rng.choice([1, 8, 60]) for _ in stems]
    docs = [(i, " ".join(rng.choices(stems, weights, k=200)) + "Łx-Ab1aaaaaa\n", "w") for i in range(60)]
    docs += [(60, None, None), (61, "", ""), (None, "abcdef " * 30, "x"), (62, "a" * 5000 + " " + ("b" * 60 + " ") * 6 + ("b" * 59 + " ") * 40, "y")]
    docs += [(i, "chainsab " + "chainsa " * 10 + "chains " * 80, "z") for i in range(70, 82)]
    docs += [docs[0], docs[0]]
    found = spelling.spelling_variants(spark.createDataFrame(docs, SCHEMA), slip_every=7)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _direct(docs, 7)
    assert any(form and form != root for _, form, root, *_ in rows)


def test_no_documents_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
