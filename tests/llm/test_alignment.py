"""Token alignment against a direct count over tokens from the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from geopulse.llm import alignment

SCHEMA = "doc_id bigint, text string, slice int, pair string"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _direct(docs: list[tuple]) -> set[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = alignment.byte_letters()
    names = {number: bytes(letters[c] for c in token) for token, number in a.get_vocab().items() if token != "<|endoftext|>"}

    def piece(number: int) -> bytes:
        return bytes([b.piece_to_id(b.id_to_piece(number)) - 3]) if b.is_byte(number) else b.id_to_piece(number).replace("▁", " ").encode()

    grouped = []
    for _, text, *_ in docs:
        groups: list[tuple[list, list]] = []
        spaced = " " + (text or "")
        ids_a, ids_b = a.encode(spaced, add_special_tokens=False).ids, b.encode(text or "")
        if text and b"".join(names[i] for i in ids_a) == b"".join(map(piece, ids_b)) == spaced.encode():
            end_a = end_b = 0
            left, right = iter(ids_a), iter(ids_b)
            while end_a < len(spaced.encode()):
                group: tuple[list, list] = ([], [])
                while not group[0] or end_a != end_b:
                    if end_a <= end_b:
                        group[0].append(next(left))
                        end_a += len(names[group[0][-1]])
                    else:
                        group[1].append(next(right))
                        end_b += len(piece(group[1][-1]))
                groups.append(group)
        grouped.append(groups)
    links = [[(x, y) for one, other in groups for x in one for y in other] for groups in grouped]
    held = Counter(pair for pairs in links for pair in set(pairs))
    most: dict[int, int] = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    rows = set()
    for (doc_id, *_), groups, pairs in zip(docs, grouped, links, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        rows.add((doc_id, *sizes, len(groups), len(pairs), sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs), digest))
    return rows


TEXTS = [
    "The quick brown fox doesn't jump over 1234567 lazy dogs.", "  two  spaces\n  and\n\n lines \t end ", " ", "\n", "a", None, "",
    "Größenwahn naïve café 東京都 \U0001f600\U0001f3fd é ﬁ 　x\xa0y", "a ▁ marker", "<|endoftext|> </s> <s> <unk> <0x41>",
    "x" * 3000 + " " + "ab" * 2000, "tail   ", "\x1c \x85   z\x00", "the the the The THE theatre", "unbelievably misaligned tokenization",
]


def test_alignment_matches_a_direct_count(spark, monkeypatch):
    docs = [(i, text, 7, "x") for i, text in enumerate(TEXTS * 2)]
    docs += [(100, "word " * 50_000, 7, "x"), (None, "no id", 7, "x"), (3, "the same id", 7, "x")]
    monkeypatch.setattr(alignment, "SLICE_BYTES", 2_000)
    found = {tuple(row) for row in alignment.aligned_documents(spark.createDataFrame(docs, SCHEMA), *FILES).collect()}
    assert found == _direct(docs)


def test_many_links_are_counted_by_id(monkeypatch):
    encoder = alignment._pair_encoder(open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read())
    listed = alignment.Aligned(encoder, TEXTS).links()
    monkeypatch.setattr(alignment, "HELD_LINKS", 0)
    counted = alignment.Aligned(encoder, TEXTS).links()
    assert len(counted[0]) < len(listed[0])
    sums = []
    for links in (listed, counted):
        sums.append(Counter())
        for document, pair, times in zip(*(column.tolist() for column in links), strict=True):
            sums[-1][document, pair] += times
    assert sums[0] == sums[1]


def test_no_documents(spark):
    assert alignment.aligned_documents(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
