"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

A byte-level BPE and a SentencePiece model cut the same bytes at different
places. Per batch of documents, an as-of merge finds the token of the other side
that covers each token's start, in both directions; together these are all
overlaps. Where two overlapping tokens also end together, a group ends, and the
tokens of a group translate each other.

Which translation of a token is usual is decided by the number of documents
that hold it. Documents are dealt into slices of bounded size and aligned once. Each slice reports its
distinct pairs of token ids, and gets their counts in the whole corpus back for the links it has stored.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.pieces import MARKER, ChunkEncoder
from geopulse.llm.text import sha256_hex, stored

#: Text whose tokens are aligned in one go, and text of one slice.
BATCH_CHARS = 500_000
SLICE_BYTES = 6_000_000
#: Distinct chunks of text that a process keeps encoded; a full table is emptied, which changes no result.
HELD_CHUNKS = 700_000
#: Links of one batch that are listed one by one; beyond, equal ones within a group are counted first.
HELD_LINKS = 10_000_000
#: Bits of a token id in a pair.
ID_BITS = 20

#: How byte-level BPE cuts text before it looks for tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither side has a token across the start of spaces that follow another character than white space.
_CHUNK = re.compile(r" +[^ ]*(?:(?<=\s) +[^ ]+)*")
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

RESULT = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)

#: Documents with their links, as places among the sorted pairs of their slice and numbers of times; and these pairs.
SLICE_ROWS = (
    "slice bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "places binary, times binary, pair bigint, documents bigint"
)


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_vocabulary(tokenizer: str) -> dict[bytes, int]:
    """Bytes and id of each token of a byte-level BPE tokenizer in JSON, without special tokens.

    The ids must be in the order of the merges, by which text is encoded.
    """
    parts = json.loads(tokenizer)
    vocabulary, letters = parts["model"]["vocab"], byte_letters()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parts["model"]["merges"]]
    ranks = [vocabulary[token] for token in merged]
    if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or ranks != sorted(ranks):
        raise ValueError("not a byte-level BPE whose ids follow its merges")
    return {bytes(letters[c] for c in token): vocabulary[token] for token in (*letters, *merged)}


class PairEncoder:
    """Encodes text with both tokenizers, each distinct chunk once."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        vocabulary = byte_vocabulary(byte_tokenizer)
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=vocabulary, special_tokens={})
        self.b = ChunkEncoder(piece_model)
        model = self.b.model
        self.bytes_b = []
        for piece in map(model.id_to_piece, range(model.vocab_size())):
            single = _BYTE_PIECE.fullmatch(piece)
            self.bytes_b.append(bytes([int(single[1], 16)]) if single else piece.replace(MARKER, " ").encode())
        self.lengths_a = {number: len(token) for token, number in vocabulary.items()}
        self.forget()

    def forget(self) -> None:
        """Empty the table of chunks."""
        self.places: dict[str, int] = {}
        #: Token ids and byte lengths of all chunks, one after the other, and their number in each chunk.
        self.tokens = [(array("i"), array("i"), array("i")) for _ in "ab"]
        self.exact = array("b")

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks, and note whether both sides give back their bytes (byte-level BPE always does)."""
        of_a = [self.a.encode_ordinary(chunk) for chunk in chunks]
        # The model itself puts the first marker before a text.
        of_b = [ids or [self.b.model.piece_to_id(MARKER)] for ids in self.b.model.encode([chunk[1:] for chunk in chunks], num_threads=1)]
        for (ids, lengths, sizes), encoded in zip(self.tokens, (of_a, of_b), strict=True):
            ids.extend(chain.from_iterable(encoded))
            sizes.extend(map(len, encoded))
        self.tokens[0][1].extend(map(self.lengths_a.__getitem__, chain.from_iterable(of_a)))
        for chunk, encoded in zip(chunks, of_b, strict=True):
            pieces = [self.bytes_b[number] for number in encoded]
            self.tokens[1][1].extend(map(len, pieces))
            self.exact.append(b"".join(pieces) == chunk.encode())
            self.places[chunk] = len(self.places)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each side, ids, byte lengths and text numbers of the tokens of all texts, each behind a space.

        A text that is empty or cannot be restored from its tokens has none.
        """
        cut = _CHUNK.findall if self.b.by_chunk else lambda text: [text]
        chunks = [cut(" " + text) if text else [] for text in texts]
        if len(self.places) > HELD_CHUNKS:
            self.forget()
        self.learn(list({chunk for of_text in chunks for chunk in of_text if chunk not in self.places}))
        place = np.fromiter(map(self.places.__getitem__, chain.from_iterable(chunks)), np.int64)
        of_text = np.repeat(np.arange(len(texts)), [len(of_text) for of_text in chunks])
        restored = np.ones(len(texts), bool)
        restored[of_text[~np.array(self.exact, bool)[place]]] = False
        place, of_text = place[restored[of_text]], of_text[restored[of_text]]
        sides = []
        for columns in self.tokens:
            ids, lengths, sizes = (np.array(column, np.int64) for column in columns)
            n = sizes[place]
            at = np.repeat((sizes.cumsum() - sizes)[place] - (n.cumsum() - n), n) + np.arange(n.sum())
            sides.append((ids[at], lengths[at], np.repeat(of_text, n)))
        return sides


@lru_cache(1)
def _pair_encoder(byte_tokenizer: str, piece_model: bytes) -> PairEncoder:
    return PairEncoder(byte_tokenizer, piece_model)


@lru_cache(2)
def _marked_numbers(bits: int) -> list[str]:
    """Every number of up to so many bits with each of the marks that may follow it."""
    return [f"{number}{mark}" for number in range(1 << bits) for mark in ",|;"]


class Aligned:
    """The aligned tokens of a batch of texts."""

    def __init__(self, encoder: PairEncoder, texts: list[str | None]):
        (self.ids_a, lengths_a, self.doc_a), (self.ids_b, lengths_b, self.doc_b) = encoder.encode(texts)
        self.n_a, self.n_b = (np.bincount(doc, minlength=len(texts)) for doc in (self.doc_a, self.doc_b))
        ends_a, ends_b = lengths_a.cumsum(), lengths_b.cumsum()
        a = pd.DataFrame({"start": ends_a - lengths_a, "doc": self.doc_a, "a": np.arange(len(ends_a))})
        b = pd.DataFrame({"start": ends_b - lengths_b, "doc": self.doc_b, "b": np.arange(len(ends_b))})
        overlaps = pd.concat([pd.merge_asof(a, b, on="start", by="doc"), pd.merge_asof(b, a, on="start", by="doc")])
        last_a, last_b = overlaps["a"].to_numpy(), overlaps["b"].to_numpy()
        ends_group = np.zeros(len(ends_a), bool)
        ends_group[last_a[ends_a[last_a] == ends_b[last_b]]] = True
        self.group_ends = ends_a[ends_group]
        self.group_a, self.group_b = (np.searchsorted(self.group_ends, ends) for ends in (ends_a, ends_b))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, id pair and number of the links between all tokens that share a group."""
        a, b = (self.group_a, self.ids_a, self.doc_a), (self.group_b, self.ids_b)
        times_a, times_b = np.ones(len(a[0]), np.int64), np.ones(len(b[0]), np.int64)
        if (np.bincount(a[0]) * np.bincount(b[0])).sum() > HELD_LINKS:
            first_a, times_a = np.unique(a[0] << ID_BITS | a[1], return_index=True, return_counts=True)[1:]
            first_b, times_b = np.unique(b[0] << ID_BITS | b[1], return_index=True, return_counts=True)[1:]
            a, b = tuple(c[first_a] for c in a), tuple(c[first_b] for c in b)
        partners = np.bincount(b[0], minlength=len(self.group_ends))
        begins = partners.cumsum() - partners
        n = partners[a[0]]
        left = np.repeat(np.arange(len(n)), n)
        right = np.arange(len(left)) - np.repeat(n.cumsum() - n, n) + np.repeat(begins[a[0]], n)
        return a[2][left], a[1][left] << ID_BITS | b[1][right], times_a[left] * times_b[right]

    def groups_text(self) -> list[str]:
        """For each text, its groups as ``a1,a2|b1;a3|b2,b3``."""
        n = len(self.group_ends)
        per_a, per_b = np.bincount(self.group_a, minlength=n), np.bincount(self.group_b, minlength=n)
        at_a = np.arange(len(self.ids_a)) + (per_b.cumsum() - per_b)[self.group_a]
        at_b = np.arange(len(self.ids_b)) + per_a.cumsum()[self.group_b]
        numbers, marks = np.empty(len(at_a) + len(at_b), np.int64), np.zeros(len(at_a) + len(at_b), np.int64)
        numbers[at_a], numbers[at_b] = self.ids_a, self.ids_b
        ends = (per_a + per_b).cumsum() - 1
        marks[ends - per_b], marks[ends] = 1, 2
        words = list(map(_marked_numbers(int(numbers.max(initial=0)).bit_length()).__getitem__, (numbers * 3 + marks).tolist()))
        stops = (self.n_a + self.n_b).cumsum().tolist()
        return ["".join(words[begin:end])[:-1] for begin, end in zip([0, *stops], stops)]

    def groups(self) -> np.ndarray:
        """Number of groups of each text."""
        ends = np.searchsorted(self.group_b, np.arange(len(self.group_ends)))
        return np.bincount(self.doc_b[ends], minlength=len(self.n_a))


def text_batches(texts: list[str | None]) -> Iterator[slice]:
    """Consecutive parts of bounded size; a longer text is one part."""
    begin = size = 0
    for at, text in enumerate(texts):
        if size > BATCH_CHARS:
            yield slice(begin, at)
            begin, size = at, 0
        size += len(text or "")
    yield slice(begin, len(texts))


def aligned_documents(
    docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token alignment of every text, with the corpus-wide use of its token pairs.

    Both files are read on the driver. Special tokens are neither added nor
    recognised. Returns doc_id, the tokens of both sides, groups and links (pairs
    of tokens in one group), n_best (links whose number of documents is the highest of
    their first token), count_sum (documents of each link, added up) and a digest
    of the groups. A null or empty text, or one that its tokens do not restore, has no tokens: zeros and an
    empty digest. Rows with equal ids are aligned one by one.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer_file, encoding="utf-8") as tokenizer, open(piece_model_file, "rb") as model:
        shared = spark.sparkContext.broadcast((tokenizer.read(), model.read()))

    def aligned(texts: pa.Table) -> Iterator[tuple[slice, Aligned]]:
        content = texts["text"].to_pylist()
        for part in text_batches(content):
            yield part, Aligned(_pair_encoder(*shared.value), content[part])

    def slice_rows(texts: pa.Table) -> pa.Table:
        """A row per document with its links, and a row per distinct pair of the slice."""
        rows, used, sizes = [], [], []
        for part, batch in aligned(texts):
            of_document, pairs, times = batch.links()
            order = np.lexsort((pairs, of_document))
            of_document, pairs, times = of_document[order], pairs[order], times[order]
            new = np.ones(len(pairs), bool)
            new[1:] = (pairs[1:] != pairs[:-1]) | (of_document[1:] != of_document[:-1])
            firsts = np.flatnonzero(new)
            used.append((pairs[firsts], np.diff(np.append(times.cumsum()[firsts] - times[firsts], times.sum()))))
            sizes.append(np.bincount(of_document[firsts], minlength=len(batch.n_a)))
            n_links = np.bincount(of_document, times, len(batch.n_a)).astype(np.int64)
            digests = [sha256_hex(groups.encode()) if groups else "" for groups in batch.groups_text()]
            columns = [texts["doc_id"][part], batch.n_a, batch.n_b, batch.groups(), n_links, pa.array(digests, pa.string())]
            rows.append(pa.table(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]))
        pairs, place = np.unique(np.concatenate([p for p, _ in used]), return_inverse=True)
        stops = [0, *(np.concatenate(sizes).cumsum() * 8).tolist()]
        documents = pa.concat_tables(rows)
        for name, values in (("places", place), ("times", np.concatenate([n for _, n in used]))):
            content = values.astype(np.int64).tobytes()
            documents = documents.append_column(name, pa.array([content[begin:end] for begin, end in pairwise(stops)], pa.binary()))
        counted = pa.table({"pair": pairs, "documents": np.bincount(place, minlength=len(pairs))})
        found = pa.concat_tables([documents, counted], promote_options="default")
        return found.append_column("slice", pa.array(np.full(len(found), texts["slice"][0].as_py()))).select(slice_names)

    def results(documents: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        places, times = (np.frombuffer(b"".join(documents[name].to_pylist()), np.int64) for name in ("places", "times"))
        of_document = np.repeat(np.arange(len(documents)), [len(content) // 8 for content in documents["places"].to_pylist()])
        for name, column in (("n_best", "best"), ("count_sum", "documents")):
            weights = times * known[column].to_numpy()[order][places]
            documents = documents.append_column(name, pa.array(np.bincount(of_document, weights, len(documents)).astype(np.int64)))
        return documents.select(names)

    names, slice_names = ([column.split()[0] for column in schema.split(", ")] for schema in (RESULT, SLICE_ROWS))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    number = F.pmod(F.xxhash64(doc_id, text), F.lit(size // SLICE_BYTES + 1))
    slices = docs.select(number.alias("slice"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    found = stored(slices.groupBy("slice").applyInArrow(slice_rows, SLICE_ROWS))
    wanted = found.where("pair IS NOT NULL").select("slice", "pair", "documents")
    counts = wanted.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # A token has at most as many partners as the other vocabulary has tokens.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    ranked = counts.select("pair", "documents", (F.col("documents") == most).alias("best"))
    answers = wanted.select(F.col("slice").alias("asked_by"), "pair").join(ranked, "pair")
    documents = found.where("pair IS NULL").drop("pair", "documents")
    return documents.groupBy("slice").cogroup(answers.groupBy("asked_by")).applyInArrow(results, RESULT)
