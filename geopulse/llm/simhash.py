"""Near-duplicate detection: SimHash fingerprints linked through Golay codewords.

Every document gets a 64-bit fingerprint. Two fingerprints are linked when few
of their bits differ. To find such pairs without comparing all, a fingerprint
is cut into three segments and each segment is decoded to a codeword of the
binary Golay code, which is perfect: every 23-bit word lies within three bits
of exactly one codeword.

If at most four bits differ, two of the three segments together differ in at
most two. Then some word lies within one bit of both fingerprints there, and
its pair of codewords is a key that both give. A fingerprint therefore gives
the codeword pairs of all words within one bit, about thirty keys in all. Rows
that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geopulse.llm.text import as_bytes, rows_with_ids, spaced_words, whole_groups
from geopulse.operators.components import connected_components
from geopulse.sources.warehouse import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Runs up to this length are compared in bulk, longer ones by search.
SHORT_RUN = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned integer; zero if it has no words."""
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last, strict=False)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of every row; a null text has no words."""

    @F.arrow_udf(LongType())
    def of_texts(texts: pa.Array) -> pa.Array:
        values = [fingerprint(content, shingle_words) for content in as_bytes(texts)]
        return pa.array(np.array(values, np.uint64).view(np.int64), pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), of_texts(F.col(text)).alias("fingerprint"))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GOLAY << (bit - 11)), words)
    return words


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables by remainder: the error to remove, the codewords one more bit away, and how many these are.

    Codewords are given by index (their upper twelve bits), as differences to
    the codeword that the word itself decodes to.
    """
    bits = 1 << np.arange(23)
    errors = np.array([sum(int(bits[i]) for i in chosen) for n in range(4) for chosen in combinations(range(23), n)])
    error_of = np.zeros(2048, np.int64)
    error_of[_remainders(errors)] = errors
    moved = error_of[:, None] ^ bits
    codewords = (moved ^ error_of[_remainders(moved)]) >> 11
    near = np.zeros((2048, 23), np.int64)
    counts = np.zeros(2048, np.int64)
    for i, row in enumerate(codewords):
        others = np.unique(row[row > 0])
        near[i, : len(others)] = others
        counts[i] = len(others)
    return error_of, near[:, : counts.max()], counts


def codeword_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, each with the position of its fingerprint."""
    error_of, near, counts = golay_tables()
    indexes, remainders = [], []
    for first, width in SEGMENTS:
        words = (values >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        remainders.append(_remainders(words))
        indexes.append((words ^ error_of[remainders[-1]]) >> 11)
    keys, rows = [], []
    every = np.arange(len(values))
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        own = number << 24 | indexes[i] << 12 | indexes[j]
        keys.append(own)
        rows.append(every)
        for segment, shift in ((i, 12), (j, 0)):
            for k in range(near.shape[1]):
                there = np.flatnonzero(counts[remainders[segment]] > k)
                keys.append(own[there] ^ near[remainders[segment][there], k] << shift)
                rows.append(there)
    return np.concatenate(keys), np.concatenate(rows)


_KEYS = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _keys_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        keys, rows = codeword_keys(values.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[rows])], schema=_KEYS)


def differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value's bits


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints which any links among them connect."""
    links, rest = [], values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = differing_bits(rest, at) <= max_bits
            found, rest = rest[close], rest[~close]
            links += [(at, other) for other in found]
            reached.extend(found)
    return links


def links_of_sorted(keys: np.ndarray, values: np.ndarray, max_bits: int) -> np.ndarray:
    """Verified links among rows of equal keys, from rows in the order of their keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    found = []
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN], strict=True):
        found += spanning_links(values[start : start + size], max_bits)
    size_of = np.repeat(sizes, sizes)
    pairs = [np.array(found, np.int64).reshape(-1, 2)]
    for lag in range(1, SHORT_RUN):
        a, b = values[:-lag], values[lag:]
        close = (keys[:-lag] == keys[lag:]) & (size_of[lag:] <= SHORT_RUN) & (differing_bits(a, b) <= max_bits)
        pairs.append(np.stack([a[close], b[close]], axis=1))
    return np.concatenate(pairs)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits (four at most).

    Not every such pair is returned, but enough of them to connect all that
    belong together: a bucket of many near copies gives a tree, not all its pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"codeword keys find differences of up to {MAX_BITS} bits")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_groups(batches):
            links = links_of_sorted(keys, values, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], schema=_LINKS)

    keyed = distinct.select("fingerprint").mapInArrow(_keys_of_batches, "key bigint, fingerprint bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints that differ in at most ``max_bits`` bits; it is null
    only where no row of the group has an id. Null texts, empty texts and
    texts of white space share the fingerprint zero.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies, with all its columns."""
    groups = near_duplicates(docs, doc_id, text, shingle_words, max_bits)
    return rows_with_ids(docs, groups.filter("doc_id <=> component_id").select("doc_id"), doc_id)
