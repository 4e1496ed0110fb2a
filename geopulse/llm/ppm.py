"""Language-model scores by prediction by partial matching.

The model predicts a text byte by byte, from up to ORDER bytes before it; these
contexts run across words. A byte that is new after the longest context is
predicted by the next shorter one, down to none at all. How likely that is, the
escape, follows from the context's number of different followers. The shorter
context leaves out all bytes that the longer one knows, since these have been
ruled out. This is sharp but easily surprised, so its probability is averaged with that of a
model which blends all contexts. A shorter context counts in how many longer
ones a byte followed, not how often, since it is only needed where these fall short.

A context with its next byte is a number. Sorted by their contexts read backwards,
the numbers are the branches of a context trie. Tasks get whole branches, by the
last bytes of the context, and work through their levels; the levels above are one small table.
To score the texts, they are dealt into slices of bounded size. Each slice asks
once for every number that it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.text import as_bytes, spaced_words, stored, whole_groups

#: Bytes in the longest context.
ORDER = 5
#: Tasks hold the branches behind so many bytes of context; the table of shorter ones has at most 256 ** BRANCH_BYTES rows.
BRANCH_BYTES = 2
#: What each known follower of a context gives up: to the escape, and to the blend of shorter contexts.
ESCAPE, BLEND = 0.5, 0.85
#: Share of the predictions by exclusion; the blend has the rest.
EXCLUDING = 0.2
#: Precedes every text; a number is read from eight bytes, of which the last ORDER + 1 count.
START = b" " * 7
#: Behind a number of ORDER + 1 bytes, so many bits are left for the place of its text.
PLACE_BITS = 63 - 8 * (ORDER + 1)
#: Bytes of text whose strings are counted in one go, are sorted in one go to look them up, and are asked for together.
HELD_BYTES = 8_000_000
SORTED_BYTES = 2_000_000
SLICE_BYTES = 24_000_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 600_000
#: At most so many of the most frequent words are looked up where the documents are read, all others by a join.
COMMON_WORDS = 50_000
COMMON_WORD_BYTES = 40

_COUNTS = pa.schema([("word", pa.binary()), ("seen", pa.int64()), ("uses", pa.int64())])
_STRINGS = pa.schema([("string", pa.int64()), ("seen", pa.int64())])
_WANTED = pa.schema([("slice", pa.int32()), ("string", pa.int64())])
_TOKENS = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def last_bytes(order: int) -> int:
    """Keeps the last byte of a number and the ``order`` bytes before it."""
    return (1 << 8 * (order + 1)) - 1


def predicted_bytes(words: list[bytes]) -> bytes:
    """The words with a space behind each, and one more for the end of the text."""
    return b" ".join([*words, b"", b""])


def strings_of(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts behind the ORDER bytes before it, as one number."""
    if not texts:
        return np.empty(0, np.int64)
    data = b"".join(START + text for text in texts)
    strings = np.ndarray((len(data) - len(START),), ">i8", data, 0, (1,)).astype(np.int64)
    strings &= last_bytes(ORDER)
    lengths = np.array([(len(text), len(START)) for text in texts]).ravel()
    return strings[np.repeat(np.tile([True, False], len(texts)), lengths)[: len(strings)]]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of every word in training texts and in all."""
    tables: dict[bool, Counter[bytes]] = {True: Counter(), False: Counter()}

    def counted() -> Iterator[pa.RecordBatch]:
        for learn, counts in tables.items():
            uses = np.fromiter(counts.values(), np.int64, len(counts))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(uses * learn), pa.array(uses)], schema=_COUNTS)
            counts.clear()

    for batch in batches:
        for learn, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
            tables[learn].update([*spaced_words(text), b""])
        if sum(map(len, tables.values())) > HELD_WORDS:
            yield from counted()
    yield from counted()


def _string_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses in training texts of every string of any text."""
    held: dict[bool, list[bytes]] = {True: [], False: []}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for learn, texts in held.items():
            strings, uses = np.unique(strings_of(texts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(uses * learn)], schema=_STRINGS)
            texts.clear()

    for batch in batches:
        for learn, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
            held[learn].append(predicted_bytes(spaced_words(text)))
            size += len(text)
            if size > HELD_BYTES:
                yield from counted()
                size = 0
    yield from counted()


class Level(NamedTuple):
    """One level of the context trie: its strings in order, and what it knows of each."""

    strings: np.ndarray
    #: Uses of the string, of its context, and the context's different followers.
    seen: np.ndarray
    uses: np.ndarray
    followers: np.ndarray
    #: Probability of the last byte if this context's followers are ruled out.
    escaped: np.ndarray
    #: Probability of the last byte by exclusion, and by blending.
    excluding: np.ndarray
    blended: np.ndarray


def next_level(above: Level | None, order: int, strings: np.ndarray, seen: np.ndarray) -> Level:
    """The level of contexts of ``order`` bytes, from the one with a byte less."""
    context = np.cumsum(np.diff(strings >> 8, prepend=-1) != 0) - 1
    uses, followers = np.bincount(context, seen)[context], np.bincount(context, seen > 0)[context]
    if above is None:
        escaped = 1 / np.maximum(256 - followers, 1)
        excluding = blended = np.full(len(strings), 1 / 256)
    else:
        at = np.searchsorted(above.strings, strings & last_bytes(order - 1))
        seen_above = above.seen[at]
        known = np.bincount(context, np.where(seen > 0, seen_above, 0))[context]
        rest, others = above.uses[at] - known, above.followers[at] - followers
        left = np.maximum(rest, 1)
        further = np.where(rest > 0, ESCAPE * others / left, 1) * above.escaped[at]
        escaped = np.where(seen_above > 0, (seen_above - ESCAPE) / left, further)
        excluding, blended = above.excluding[at], above.blended[at]
    total = np.maximum(uses, 1)
    here = np.where(seen > 0, (seen - ESCAPE) / total, ESCAPE * followers / total * escaped)
    blend = (seen - BLEND * (seen > 0) + BLEND * followers * blended) / total
    return Level(strings, seen, uses, followers, escaped, np.where(uses > 0, here, excluding), np.where(uses > 0, blend, blended))


def walk_down(above: Level | None, order: int, strings: np.ndarray, seen: np.ndarray, last: int) -> Level:
    """The level of ``last`` bytes of context, from the ordered strings there, by all levels from ``order`` on."""
    levels = [(strings, seen)]
    for shorter in range(last - 1, order - 1, -1):
        longer, uses = levels[-1]
        found, place = np.unique(longer & last_bytes(shorter), return_inverse=True)
        levels.append((found, np.bincount(place, uses > 0, len(found)).astype(np.int64)))
    for at, (found, uses) in enumerate(reversed(levels), order):
        above = next_level(above, at, found, uses)
    return above


def score_strings(strings: DataFrame) -> DataFrame:
    """log10 probability of the last byte of each string after the bytes before it.

    ``strings`` has the columns string (distinct) and seen (uses in training texts).
    """

    def shorter(order: int) -> Column:
        return F.col("string").bitwiseAND(F.lit(last_bytes(order))).alias("string")

    branches = strings.groupBy(shorter(BRANCH_BYTES)).agg(F.max("seen").alias("seen"))
    top = branches.groupBy(shorter(BRANCH_BYTES - 1)).agg(F.count_if(F.col("seen") > 0).alias("seen")).orderBy("string").toArrow()
    above = walk_down(None, 0, top["string"].to_numpy(), top["seen"].to_numpy(), BRANCH_BYTES - 1) if len(top) else None
    shared = strings.sparkSession.sparkContext.broadcast(above)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, seen in whole_groups(batches):
            order = np.argsort(found)
            level = walk_down(shared.value, BRANCH_BYTES, found[order], seen[order], ORDER)
            chance = EXCLUDING * level.excluding + (1 - EXCLUDING) * level.blended
            yield pa.RecordBatch.from_arrays([pa.array(level.strings), pa.array(np.log10(chance).astype(np.float32))], ["string", "score"])

    branch = F.shiftright("string", 8).bitwiseAND(F.lit(256**BRANCH_BYTES - 1)).alias("branch")
    dealt = strings.select(branch, "string", "seen").repartition("branch").sortWithinPartitions("branch")
    return dealt.mapInArrow(score, "string bigint, score float")


def lowest_common_band(sizes: dict[int, int], most: int = COMMON_WORDS) -> int:
    """The band of uses from which on there are at most ``most`` words, given the number of words in each band."""
    lowest, words = max(sizes, default=0) + 1, 0
    for band in sorted(sizes, reverse=True):
        words += sizes[band]
        if words > most:
            break
        lowest = band
    return lowest


def blocks_of(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts as they are predicted, in blocks small enough to sort their strings together."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append(predicted_bytes(spaced_words(text)))
        size += len(held[-1])
        if size > SORTED_BYTES or len(held) == 1 << PLACE_BITS:
            yield held
            held, size = [], 0
    if held:
        yield held


def distinct(strings: np.ndarray) -> np.ndarray:
    """The different strings in order; faster on many numbers than the hash table of numpy's unique."""
    ordered = np.sort(strings)
    return ordered[np.diff(ordered, prepend=-1) != 0]


def text_scores(block: list[bytes], strings: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The summed scores of the strings of each text, given all ``strings`` in order.

    Sorted with the places of their texts, equal strings are looked up once.
    """
    uses = strings_of(block)
    uses <<= PLACE_BITS
    uses |= np.repeat(np.arange(len(block)), [len(text) for text in block])
    uses.sort()
    used = uses >> PLACE_BITS
    firsts = np.flatnonzero(np.diff(used, prepend=-1))
    found = scores[np.searchsorted(strings, used[firsts])]
    return np.bincount(uses & ((1 << PLACE_BITS) - 1), np.repeat(found, np.diff(firsts, append=len(uses))), len(block))


def _wanted(texts: pa.Table) -> pa.Table:
    """The distinct strings of a slice of texts."""
    found = distinct(np.concatenate([np.empty(0, np.int64), *(distinct(strings_of(block)) for block in blocks_of(as_bytes(texts["text"])))]))
    return pa.table([np.full(len(found), texts["slice"][0].as_py()), found], schema=_WANTED)


def _document_words(shared: Broadcast):
    """Scores and sums over the common words of each document of a slice, and its other words one by one."""

    def run(texts: pa.Table, scored: pa.Table) -> pa.Table:
        common = shared.value
        order = np.argsort(scored["string"].to_numpy())
        strings, scores = scored["string"].to_numpy()[order], scored["score"].to_numpy()[order]
        keys: list[bytes] = []
        uses: list[int] = []
        firsts, sums = [], []
        documents = as_bytes(texts["text"])
        totals = np.concatenate([np.empty(0), *(text_scores(block, strings, scores) for block in blocks_of(documents))])
        for text, score in zip(documents, totals, strict=True):
            words = [*spaced_words(text), b""]
            n_known, base = 0, 0.0
            firsts.append(len(keys))
            for word, n in Counter(words).items():
                if word in common:
                    known, base_of_word = common[word]
                    n_known += n * known
                    base += n * base_of_word
                else:
                    keys.append(word)
                    uses.append(n)
            # The sums travel with the first of the other words, or with an end that is not counted.
            if firsts[-1] == len(keys):
                keys.append(b"")
                uses.append(0)
            sums.append((len(words), n_known, base, score))
        places = np.array(firsts, np.int64)
        of_document = np.repeat(np.arange(len(places)), np.diff(places, append=len(keys)))
        rows = (texts["slice"][0].as_py() << 32) + of_document if sums else of_document
        columns = [pa.array(rows), texts["doc_id"].take(pa.array(of_document)), pa.array(keys, pa.binary()), pa.array(uses, pa.int64())]
        for values, field in zip(zip(*sums, strict=True) if sums else [[]] * 4, list(_TOKENS)[4:], strict=True):
            column = np.zeros(len(keys), field.type.to_pandas_dtype())
            column[places] = values
            columns.append(pa.array(column))
        return pa.table(columns, schema=_TOKENS)

    return run


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learn`` holds.

    Letters A-Z count as lower case, and white space only separates words.
    Returns doc_id, n_tokens (words and the end), n_known (of them in training
    texts), train_tokens, base_score (log10 probability by word frequency
    alone, with half a use added to every word) and score (log10 probability
    by the model). A null text is empty; rows with equal ids are scored one by one.
    """
    spark = docs.sparkSession
    learnt = docs.select(F.coalesce(learn, F.lit(False)), F.col(text))
    counted = learnt.mapInArrow(_word_counts, "word binary, seen bigint, uses bigint")
    words = stored(counted.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("uses").alias("uses")))
    size = F.sum(F.col("uses") * (F.octet_length("word") + 1))
    n, v, n_bytes = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0), F.coalesce(size, F.lit(0))).first()
    base = F.log10((F.col("seen") + 0.5) / (n + 0.5 * (v + 1)))
    scored = words.select("word", "uses", (F.col("seen") > 0).cast("int").alias("known"), base.alias("base"))

    short = scored.filter(F.octet_length("word") <= COMMON_WORD_BYTES)
    # A sorted limit would send so many words of every partition to the driver.
    band = F.floor(F.log2("uses") * 16)
    lowest = lowest_common_band(dict(map(tuple, short.groupBy(band).agg(F.count("*")).collect())))
    common = short.filter(band >= lowest).drop("uses").collect()
    shared = spark.sparkContext.broadcast({bytes(word): tuple(values) for word, *values in common})

    strings = stored(learnt.mapInArrow(_string_counts, "string bigint, seen bigint").groupBy("string").agg(F.sum("seen").alias("seen")))
    # Asking and scoring read the same columns, so that Spark deals out the texts only once.
    number = F.pmod(F.xxhash64(doc_id, text), F.lit(n_bytes // SLICE_BYTES + 1)).cast("int")
    slices = docs.select(number.alias("slice"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    wanted = slices.groupBy("slice").applyInArrow(_wanted, "slice int, string bigint")
    answers = wanted.join(score_strings(strings), "string").select("slice", "string", "score")
    tokens = slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        _document_words(shared), "row bigint, doc_id bigint, word binary, n bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    parts = tokens.join(scored.drop("uses"), "word")
    sums = parts.groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.col("n") * F.col("known")).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        F.sum(F.col("base_score") + F.col("n") * F.col("base")).alias("base_score"),
        F.sum("score").alias("score"),
    )
    return sums.drop("row")
