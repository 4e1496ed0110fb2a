"""Removal of repeated passages against a search of every string."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from geopulse.llm import repeats


def direct(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    seen: set[bytes] = set()
    found = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                covered[i : i + length] = b"\1" * length
            seen.add(string)
        runs = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        found[doc_id] = (len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_a_search_of_every_string(spark, seed):
    random.seed(seed)

    def prose(n: int) -> str:
        return "".join(random.choices("abcdeé fgh", k=n))

    shared = [prose(n) for n in (90, 99, 100, 101, 150, 400)]
    texts: list[str | None] = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 200, "ab" * 51]
    for _ in range(60):
        parts = [random.choice([prose(random.randrange(1, 120)), random.choice(shared)]) for _ in range(random.randrange(1, 8))]
        texts.append("".join(parts))
    near = list(prose(900))
    for _ in range(12):
        near[random.randrange(900)] = random.choice("XYZ")
        texts.append("".join(near))
    texts += texts[10:20]
    random.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as doc", "2 as version").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == direct(rows, 100)


def test_missing_and_repeated_ids(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=200))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, text + "!"), (2, None)], "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect()), key=repr)
    assert [r for r in got if r[0] != 4] == [(2, 0), (None, 200)]
    assert [n for doc_id, n in got if doc_id == 4] in ([0, 0, 200], [0, 200, 200])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_phrases_of_copies_are_dealt_out_by_document():
    text = "".join(random.Random(7).choices("abcdefgh", k=2000))
    batch = pa.record_batch([pa.array(range(50)), pa.array([5] * 50), pa.array([text] * 50)], ["doc", "version", "text"])
    rows = next(repeats._phrases(100)(iter([batch]))).to_pylist()
    keys = {row["doc"]: row["head"] for row in rows if row["place"] < 0}
    assert len(set(keys.values())) == len(keys) == 49
