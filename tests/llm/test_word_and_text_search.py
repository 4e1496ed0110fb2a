"""Contamination, exact copies and piece encoding against direct readings of their rules."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
import sentencepiece

from geopulse.llm import decontamination, exact_dedup, pieces
from geopulse.llm.queries import piece_model

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "One two three four five six seven eight nine ten eleven twelve"


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def hits(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, int, list[str]]:
    words = WORD.findall(lower(text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        of_item = WORD.findall(lower(item or ""))
        size = min(10, len(of_item))
        for i in range(len(of_item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == of_item[i : i + size]:
                    hit |= set(range(j, j + size))
                    found |= {item_id} - {None}
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("per_pass", [3, 200_000])
def test_passages_match_a_direct_search(spark, per_pass):
    texts = [
        PASSAGE,
        f"zero, {PASSAGE.upper()}! thirteen",
        PASSAGE.replace("five", "5ive"),
        "short item",
        "a SHORT-item twice: short item",
        "élan vital ÉLAN vital",
        None,
        "",
        "...",
        f"{PASSAGE} {PASSAGE} " * 40,
    ]
    items = [("b", PASSAGE), ("b", PASSAGE), ("a", "Short item"), ("c", None), (None, "vital Élan"), ("é", "élan"), ("d", "!")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as item_id", "2 as spans")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_passages(docs, benchmark, windows_per_pass=per_pass)
    rows = found.withColumn("n_hit", decontamination.hit_words(found["benchmark_passages"])).collect()
    got = {r.doc_id: (r.benchmark_passages.n_words, r.n_hit, r.benchmark_passages.item_ids) for r in rows}
    assert got == {i: hits(text, items) for i, text in enumerate(texts)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, n_hit, _) in got.items() if not n_hit}
    assert clean.columns == docs.columns


def test_empty_tables_have_no_passages(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.drop_contaminated(docs, none).count() == 1
    assert decontamination.drop_contaminated(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("trie_bytes", [1, 64 << 20])
def test_exact_copies_match_a_direct_grouping(spark, trie_bytes):
    texts = ["a b", "ab", " ab", "abc", "", None, " \t", "ab ", "é", "e", "a b", "abc" * 5000, "abc" * 4999 + "abd"]
    rows = [(100 - i, text) for i, text in enumerate(texts)] + [(None, "only here"), (None, "ab "), (7, "ab"), (7, "ab")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 as size", "0 as keep_id").repartition(3)

    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for body, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(body.encode()).hexdigest()
        expected += [(doc_id, keep, len(members), doc_id == keep, digest) for _, _, doc_id in members]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(docs, trie_bytes=trie_bytes).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_trie_splits_edges_and_keeps_every_key():
    trie = exact_dedup.PatriciaTrie()
    keys = [b"", b"abc", b"abd", b"ab", b"abcde", b"x", b"abcdf"]
    assert [trie.insert(key, exact_dedup.Owner(1, i, 1)) for i, key in enumerate(keys)] == [True] * len(keys)
    assert not trie.insert(b"ab", exact_dedup.Owner(1, 0, 1))
    assert dict(trie.take())[b"ab"] == exact_dedup.Owner(1, 0, 2)
    assert not list(trie.take())


def test_pieces_match_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    texts = [
        "Hello  world", " lead", "trail ", "   ", " ", "▁", "a▁b ▁ c", "tab\tline\nend", "", None, "naïve ﬁ 你好 🙂‍", "\x00 \x01",
        "x" * 30_000, "12345 67,8", "<s> </s> <0x0A>", "word " * 5000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    done = docs.withColumn("ids", pieces.piece_ids(docs, docs["text"], piece_model(), table_bytes=200))
    done = done.withColumn("back", pieces.decoded_text(done, done["ids"], piece_model()))
    done = done.withColumn("digests", pieces.round_trip(done, done["text"], piece_model()))
    for row in done.collect():
        ids = [*model.encode(texts[row.doc_id] or ""), model.eos_id()]
        assert row.ids == ids
        assert row.back == model.decode(ids) == (texts[row.doc_id] or "").replace("▁", " ")
        assert row.digests.n_tokens == len(ids)
        assert row.digests.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.digests.decoded_sha256 == hashlib.sha256(row.back.encode()).hexdigest()


def test_encoder_uses_the_chunk_table():
    with open(os.path.join(piece_model()), "rb") as file:
        assert pieces.ChunkEncoder(file.read()).by_chunk
