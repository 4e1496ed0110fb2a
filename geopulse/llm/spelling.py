"""Spelling variants: words that one edit turns into a much more frequent word.

All words form a trie, kept as a table of edges from node to node. A word looks
for its neighbours as a frontier of states: which node it has reached with
how many of its own characters, and whether it has used its one edit. At any
place before its end it may take a character that it does not have, or swap one;
from there on its own characters must lead to the end of another word.

Edges are several characters long. So a state is only made where the characters
behind the edit fit as well, and the frontier reaches the ends in a few joins
instead of one for each character. Nodes are hashes of their prefix; words
that are found are compared in full.

Of each pair only the shorter word, or the smaller of two equally long ones,
looks for the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.sources.warehouse import ensure_checkpoint_dir

MIN_LENGTH = 6
MIN_USES = 5
#: A form is used at least so many times as often as its variant.
MORE_FREQUENT = 5
#: One in so many of a document's words loses a character.
SLIP_EVERY = 199
#: Characters of an edge behind the edit.
STRIDE = 4
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Stands behind the last character of a word; no word contains it.
END = "$"

#: Latin-1 bytes: letters stay, A-Z in lower case, all others (and "?" for characters beyond) become spaces.
_LETTERS = bytes(b if b in range(0x61, 0x7B) or b >= 0xC0 else 0x20 for b in bytes(range(256)).lower())
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def words_with_slips(doc_id: object, text: str, every: int = SLIP_EVERY) -> Counter[bytes]:
    """Words of a document in Latin-1 with their uses; by a rule on id and word, one in ``every`` has lost a character."""
    start = crc32(f"{doc_id}:".encode())
    counts: Counter[bytes] = Counter()
    for word, n in Counter(text.encode("latin-1", "replace").translate(_LETTERS).split()).items():
        chance = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if chance % every == 0:
            at = chance % len(word)
            word = word[:at] + word[at + 1 :]
        counts[word] += n
    return counts


def word_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slip_every: int = SLIP_EVERY) -> DataFrame:
    """Every word of at least MIN_LENGTH characters and MIN_USES uses in all texts, with its uses ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = {word.decode("latin-1"): n for word, n in held.items() if len(word) >= MIN_LENGTH}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], schema=_COUNTS)

        for batch in batches:
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.update(words_with_slips(key, content or "", slip_every))
                if len(held) > HELD_WORDS:
                    yield counted()
        yield counted()

    counted = docs.select(doc_id, text).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_USES)


def _piece(start: Column | int, length: Column | int) -> Column:
    """Characters of a word and its end from ``start`` (0 is the first)."""
    start, length = (F.lit(v) if isinstance(v, int) else v for v in (start, length))
    return F.substring(F.concat("word", F.lit(END)), start + 1, length)


def _node(characters: Column) -> Column:
    """The trie node that the first so many characters of a word lead to."""
    return F.xxhash64(_piece(0, characters))


def trie_edges(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (step, next) and edges behind a free character (step, free, next).

    A step is a node together with the characters that follow, or that follow the free one.
    """
    places = words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))
    at = F.col("at")
    plain = places.select(F.xxhash64(_node(at), _piece(at, STRIDE)).alias("step"), _node(at + STRIDE).alias("next"))
    free = places.where(at < F.char_length("word")).select(
        F.xxhash64(_node(at), _piece(at + 1, STRIDE)).alias("step"), _piece(at, 1).alias("free"), _node(at + 1 + STRIDE).alias("next")
    )
    return plain.distinct(), free.distinct()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of distinct ``word`` values that differ by one inserted, deleted or replaced character, both ways."""
    ensure_checkpoint_dir(words.sparkSession)
    plain, free = trie_edges(words)
    plain = plain.checkpoint()
    length = F.char_length("word")
    places = words.select("word", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    # The free character comes before the word's own one, or takes the place of a smaller one.
    edits = F.explode(F.when(F.col("at") < length, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("swapped")
    started = places.select("word", "at", edits)
    behind = F.col("at") + F.col("swapped")
    starts = started.select(
        "word", F.xxhash64(_node(F.col("at")), _piece(behind, STRIDE)).alias("step"), F.when(F.col("swapped") == 1, _piece(F.col("at"), 1)).alias("own"), (behind + STRIDE).alias("at")
    )
    frontier = starts.join(free, "step").where("own IS NULL OR free > own").select("word", "at", F.col("next").alias("node")).distinct().checkpoint()
    found = frontier.where(F.col("at") > length)
    while True:
        on_the_way = frontier.where(F.col("at") <= length)
        if on_the_way.isEmpty():
            break
        steps = on_the_way.select("word", (F.col("at") + STRIDE).alias("at"), F.xxhash64("node", _piece(F.col("at"), STRIDE)).alias("step"))
        frontier = steps.join(plain, "step").select("word", "at", F.col("next").alias("node")).distinct().checkpoint()
        found = found.union(frontier.where(F.col("at") > length))
    ends = words.select(F.col("word").alias("near"), F.xxhash64(F.concat("word", F.lit(END))).alias("node"))
    pairs = found.select("word", "node").join(ends, "node").where(F.levenshtein("word", "near") == 1).select("word", "near").distinct().checkpoint()
    return pairs.union(pairs.select("near", "word"))


def roots_of(forms: DataFrame) -> DataFrame:
    """Follow (word, form) from form to form; returns (word, root) for each word that has a form.

    Each step doubles the distance covered, and a chain is short, since every form is
    several times as frequent as the word before it.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("last"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root"), F.col("last").isNotNull().alias("moved")).checkpoint()
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slip_every: int = SLIP_EVERY) -> DataFrame:
    """Every frequent enough word with the form that it is a variant of, and that form's own last form.

    Returns word, form (null if none), root, n, n_near and form_n. A null text
    has no words; a row that is there twice counts twice; a missing id counts as the text ``None``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, doc_id, text, slip_every).checkpoint()
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The largest count wins, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("form"))).alias("best")
    around = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(around, "word", "left")
    is_form = -F.col("best.fewer") >= MORE_FREQUENT * F.col("n")
    chosen = joined.select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, -F.col("best.fewer")).alias("form_n"),
    ).checkpoint()
    roots = roots_of(chosen.where("form IS NOT NULL"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
