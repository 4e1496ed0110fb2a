"""Exact deduplication with Patricia tries.

Two texts are equal when they are the same after all white space is deleted.
Each task first collects its own texts in a compressed radix trie, so that a
text with millions of copies leaves a task once. The distinct texts are then
dealt out by length and content hash, and a second trie compares them byte by
byte. A terminal node remembers the owner: the row that stays for its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geopulse.llm.text import WHITE_SPACE, as_bytes, rows_with_ids, sha256_hex

#: Text bytes that a task's trie holds before its owners move on.
TRIE_BYTES = 64 << 20

TEXTS = "size bigint, hash bigint, body binary, n_chars bigint, keep_id bigint, group_size bigint"
OWNERS = "text_sha256 string, keep_id bigint, group_size bigint"


class Owner(NamedTuple):
    """The best row of a text so far, and how many rows have it."""

    n_chars: int
    doc_id: int | None
    rows: int

    def merged(self, other: Owner) -> Owner:
        """More characters win, then the smaller id; a row without an id loses a tie."""

        def rank(o: Owner) -> tuple:
            return (-o.n_chars, o.doc_id is None, o.doc_id or 0)

        best = min(self, other, key=rank)
        return Owner(best.n_chars, best.doc_id, self.rows + other.rows)


class Node:
    __slots__ = ("children", "label", "owner")

    def __init__(self, label: bytes, owner: Owner | None = None):
        self.label = label
        self.owner = owner
        self.children: dict[int, Node] = {}


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving: compares slices, not single bytes."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each terminal node holds an owner."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, owner: Owner) -> bool:
        """Add a row; returns whether its key is new."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = Node(key[at:], owner)
                return True
            shared = common_prefix(child.label, key[at : at + len(child.label)])
            if shared < len(child.label):
                upper = Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
            node, at = child, at + shared
        new = node.owner is None
        node.owner = owner if new else node.owner.merged(owner)
        return new

    def take(self) -> Iterator[tuple[bytes, Owner]]:
        """Every key with its owner; the trie is empty afterwards."""
        open_nodes = [(b"", self.root)]
        self.root = Node(b"")
        while open_nodes:
            prefix, node = open_nodes.pop()
            key = prefix + node.label
            if node.owner is not None:
                yield key, node.owner
            open_nodes += [(key, child) for child in node.children.values()]


def without_space(text: bytes) -> bytes:
    return text.translate(None, WHITE_SPACE)


def content_hash(body: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(body), "big", signed=True)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_TEXTS_ARROW = pa.schema(
    [("size", pa.int64()), ("hash", pa.int64()), ("body", pa.binary()), ("n_chars", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64())]
)
_OWNERS_ARROW = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def local_texts(trie_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct texts of a task with their best row; a full trie is passed on and begun anew."""

    def rows(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for body, owner in trie.take():
            out.append((len(body), content_hash(body), body, *owner))
            held += len(body)
            if held > 8 << 20:
                yield _batch(out, _TEXTS_ARROW)
                out, held = [], 0
        yield _batch(out, _TEXTS_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = PatriciaTrie(), 0
        for batch in batches:
            lengths = batch.column(2).to_pylist()
            for doc_id, text, n_chars in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), lengths, strict=True):
                body = without_space(text)
                held += len(body) * trie.insert(body, Owner(n_chars or 0, doc_id, 1))
                if held > trie_bytes:
                    yield from rows(trie)
                    held = 0
        yield from rows(trie)

    return run


def text_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the owners of equal texts, from rows in the order of length and hash.

    Length and hash head every key, so all texts that share them lie in one
    subtree. Once the order has passed a subtree it is complete: its owners
    are written out and its memory is freed.
    """
    trie, current = PatriciaTrie(), None
    for batch in batches:
        out = []
        columns = (batch.column(i).to_pylist() for i in range(batch.num_columns))
        for size, digest, body, n_chars, doc_id, rows in zip(*columns, strict=True):
            if (size, digest) != current:
                out += [(sha256_hex(key), owner.doc_id, owner.rows) for key, owner in trie.take()]
                current = (size, digest)
            trie.insert(body, Owner(n_chars, doc_id, rows))
        yield _batch(out, _OWNERS_ARROW)
    yield _batch([(sha256_hex(key), owner.doc_id, owner.rows) for key, owner in trie.take()], _OWNERS_ARROW)


@F.arrow_udf(StringType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text without its white space."""
    return pa.array([sha256_hex(without_space(text)) for text in as_bytes(texts)], pa.string())


def owners_of_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: its digest, the id of the row that stays and the number of its rows."""
    rows = docs.select(F.col(doc_id).cast("bigint"), F.col(text), F.char_length(text).cast("bigint"))
    distinct = rows.mapInArrow(local_texts(trie_bytes), TEXTS)
    return distinct.repartition("size", "hash").sortWithinPartitions("size", "hash").mapInArrow(text_owners, OWNERS)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For every row of ``docs``, which row stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Of equal texts
    the row with the most characters stays, then the one with the smallest id.
    A null text counts as empty. A row without an id stays only if no row of
    its text that is as long has one. If ids repeat, rows with the id that
    stays are all marked as kept.
    """
    owners = owners_of_texts(docs, doc_id, text, trie_bytes)
    digests = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"))
    return digests.join(owners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each text, with all its columns."""
    return rows_with_ids(docs, owners_of_texts(docs, doc_id, text).select("keep_id"), doc_id)
