"""Removal of repeated passages by prefix-free parsing.

A passage is repeated where a byte string of a given length also starts
earlier in the corpus. Comparing all strings of all documents would sort the
text a hundred times over. Instead, the text is parsed into phrases at places
that its content alone decides, so that equal strings are parsed alike:

1. A hash slides over the text; the smallest hash within a string's reach is
   its trigger. The strings that share a trigger form a phrase.
2. The dictionary keeps each distinct phrase with its first occurrence. Every
   other occurrence is repeated as a whole.
3. Distinct phrases around the same trigger text can still share strings, at
   the edges of repeated passages. A suffix array of these phrases brings equal
   strings together; as they hold the same trigger, each task can sort the
   suffixes of its own triggers.
4. The parse, sorted by phrase and then by place, tells which occurrence comes
   first. A string never reaches beyond its phrase, so suffixes of the parse
   need no order beyond their first phrase. Both orders together give the
   repeated ranges of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.text import as_bytes, sha256_hex, whole_groups
from geopulse.sources.warehouse import ensure_checkpoint_dir

STRING_BYTES = 100
TRIGGER_BYTES = 24
#: Low bits of a hash that hold its position, so that the first of equal hashes is the smallest.
PLACE_BITS = 31

#: An odd number that spreads ids over all bits.
DOC_FACTOR = 0x1E3779B97F4A7C15

#: Stands for a missing id, which comes last.
NO_ID = 2**63 - 1

PHRASES = "head bigint, phrase bigint, doc bigint, version bigint, place bigint"
_PHRASES = pa.schema([(name, pa.int64()) for name in ("head", "phrase", "doc", "version", "place")])
PLACES = "head bigint, doc bigint, version bigint, begin int, last int, trigger int"
_PLACES = pa.schema([("head", pa.int64()), ("doc", pa.int64()), ("version", pa.int64()), ("begin", pa.int32()), ("last", pa.int32()), ("trigger", pa.int32())])
_RANGES = pa.schema([("doc", pa.int64()), ("version", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])


def window_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of the TRIGGER_BYTES bytes from each position."""
    size = len(text) - TRIGGER_BYTES + 1
    mixed = np.zeros(size, np.uint64)
    for at in range(0, TRIGGER_BYTES, 8):
        part = np.ndarray((size,), "<u8", text, at, (1,))
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def parse(text: bytes, length: int = STRING_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a text: first and last start of their strings, their triggers and the hashes there."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = window_hashes(text)
    low = np.uint64((1 << PLACE_BITS) - 1)
    placed = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    triggers = (sliding_least(placed, length - TRIGGER_BYTES + 1) & low).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], triggers[1:] != triggers[:-1]]))
    lasts = np.append(begins[1:], len(triggers)) - 1
    return begins, lasts, triggers[begins], hashes[triggers[begins]].view(np.int64)


def is_first(*sorted_columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it in any of the columns."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in sorted_columns])
    return new


def _phrases(length: int):
    """Phrases of the texts, under the hash at their trigger.

    Of equal phrases in a batch only the first goes there. The others are repeated whatever the rest
    of the corpus holds: their place is made negative, and they are dealt out by document. So a phrase
    that most documents share does not pile up in one task, nor do the phrases of a text with many copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 5]
            for doc, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2)), strict=True):
                begins, lasts, triggers, heads = parse(text, length)
                digests = [xxhash.xxh64_intdigest(text[a : b + length]) for a, b in zip(begins.tolist(), lasts.tolist(), strict=True)]
                places = begins << 32 | (lasts - begins) << 16 | (triggers - lasts)
                parts.append((heads, np.array(digests, np.uint64).view(np.int64), np.full(len(begins), doc), np.full(len(begins), version), places))
            heads, phrases, docs, versions, places = (np.concatenate(column) for column in zip(*parts, strict=True))
            order = np.lexsort((places, versions, docs, phrases))
            # A row that is there twice is one document, not a repetition.
            order = order[is_first(phrases[order], docs[order], versions[order], places[order])]
            again = order[~is_first(phrases[order])]
            places[again] = ~places[again]
            heads[again] = versions[again] ^ docs[again] * DOC_FACTOR
            phrases[again] = 0
            yield pa.RecordBatch.from_arrays([pa.array(column[order]) for column in (heads, phrases, docs, versions, places)], schema=_PHRASES)

    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated phrases (trigger -1), and the first of each phrase that shares its trigger text with others."""
    for heads, phrases, docs, versions, places in whole_groups(batches):
        once = is_first(heads, phrases, docs, versions, places)
        heads, phrases, docs, versions, places = (column[once] for column in (heads, phrases, docs, versions, places))
        known = places < 0
        begins = np.where(known, ~places, places)
        lasts = (begins >> 32) + (begins >> 16 & 0xFFFF)
        triggers = lasts + (begins & 0xFFFF)
        new = is_first(heads, phrases) & ~known
        group = np.cumsum(is_first(heads)) - 1
        contested = new & (np.bincount(group, new)[group] > 1)
        triggers[~new] = -1
        wanted = contested | ~new
        columns = (heads, docs, versions, begins >> 32, lasts, triggers)
        yield pa.RecordBatch.from_arrays([pa.array(c[wanted]).cast(f.type) for c, f in zip(columns, _PLACES, strict=True)], schema=_PLACES)


def suffix_ranks(text: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Rank of each suffix of ``text`` among all by its first n bytes, and n, which is over half of ``length``.

    The suffix array is built by prefix doubling: the order by the first n
    bytes gives the order by 2n bytes. Equal beginnings share a rank.
    """
    reach = 8
    keys = np.ndarray((len(text) - reach + 1,), ">u8", text, 0, (1,)).astype(np.uint64)
    while True:
        order = np.argsort(keys)
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.cumsum(is_first(keys[order]))
        if reach * 2 > length:
            return ranks, reach
        keys = ranks[:-reach] << 32 | ranks[reach:]
        reach *= 2


def shared_strings(sizes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings that also start earlier in a part of the dictionary, as ranges of neighbouring starts.

    ``text`` holds the part's phrases one after the other, in corpus order.
    Returns the phrase, first start and last start (within the phrase) of each range.
    """
    ends = np.cumsum(sizes)
    phrase = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(text)) + length <= ends[phrase])
    ranks, reach = suffix_ranks(text, length)
    strings = ranks[starts] << 32 | ranks[starts + length - reach]
    order = np.argsort(strings)
    earlier = np.ones(len(starts), bool)
    earlier[np.minimum.reduceat(order, np.flatnonzero(is_first(strings[order])))] = False
    again = starts[earlier]
    new = np.ones(len(again), bool)
    new[1:] = (again[1:] != again[:-1] + 1) | (phrase[again[1:]] != phrase[again[:-1]])
    firsts, lasts = again[new], again[np.append(new[1:], True)[: len(again)]]
    owners = phrase[firsts]
    offsets = ends[owners] - sizes[owners]
    return owners, firsts - offsets, lasts - offsets


def _edges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, docs, versions, begins, pieces in whole_groups(batches):
            order = np.lexsort((begins, versions, docs))
            docs, versions, begins, pieces = (column[order] for column in (docs, versions, begins, pieces))
            text = np.frombuffer(b"".join(pieces), np.uint8)
            owners, firsts, lasts = shared_strings(np.array([len(piece) for piece in pieces]), text, length)
            columns = (docs[owners], versions[owners], begins[owners] + firsts, begins[owners] + lasts + length)
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _RANGES, strict=True)], schema=_RANGES)

    return run


def without_ranges(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int]:
    """The text without the given ranges, and how many separate runs they cover."""
    kept, at, runs, end = [], 0, 0, -1
    for begin, stop in sorted((r["begin"], r["end"]) for r in ranges or ()):
        if begin > end:
            runs += 1
            kept.append(text[at:begin])
        end = at = max(end, stop)
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document.
    Returns doc_id, n_bytes, n_removed, n_spans (separate removed runs),
    ``kept`` (the remaining bytes, binary) and kept_sha256 for every row. A null text is empty. Rows
    without an id come last; rows that share an id are ordered by a hash of
    their text, and identical rows count as one document.
    """
    # Both joins below read the same three columns, so that Spark deals out the texts only once.
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(text).alias("version"),
        F.col(text).cast("binary").alias("text"),
    )
    ensure_checkpoint_dir(docs.sparkSession)
    phrases = rows.select("doc", "version", "text").mapInArrow(_phrases(length), PHRASES)
    dealt = phrases.repartition("head").sortWithinPartitions("head", "phrase", "doc", "version", "place")
    places = dealt.mapInArrow(_places, PLACES).checkpoint()
    whole = places.filter("trigger < 0").select("doc", "version", "begin", (F.col("last") + length).cast("int").alias("end"))
    contested = places.filter("trigger >= 0").groupBy("doc", "version").agg(F.collect_list(F.struct("head", "begin", "last")).alias("places"))
    cut = rows.join(contested, ["doc", "version"]).select("doc", "version", "text", F.explode("places").alias("at"))
    piece = F.substring("text", F.col("at.begin") + 1, F.col("at.last") - F.col("at.begin") + length)
    pieces = cut.select("at.head", "doc", "version", "at.begin", piece.alias("piece")).distinct()
    edges = pieces.repartition("head").sortWithinPartitions("head").mapInArrow(_edges(length), "doc bigint, version bigint, begin int, end int")

    ranges = whole.union(edges).groupBy("doc", "version").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))

    @F.arrow_udf("struct<n_bytes: bigint, n_spans: bigint, kept: binary, kept_sha256: string>")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for content, of_text in zip(as_bytes(texts), found.to_pylist(), strict=True):
            kept, runs = without_ranges(content, of_text)
            out.append({"n_bytes": len(content), "n_spans": runs, "kept": kept, "kept_sha256": sha256_hex(kept)})
        kind = pa.struct([("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])
        return pa.array(out, kind)

    done = rows.join(ranges, ["doc", "version"], "left").select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), remove("text", "ranges").alias("done")).select("doc_id", "done.*")
    n_removed = F.col("n_bytes") - F.octet_length("kept")
    return done.select("doc_id", "n_bytes", n_removed.cast("bigint").alias("n_removed"), "n_spans", "kept", "kept_sha256")
