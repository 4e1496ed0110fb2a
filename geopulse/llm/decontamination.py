"""Benchmark decontamination by Wu-Manber search over words.

A benchmark item is cut into windows of consecutive words. A document is
contaminated where one of those windows occurs in it. The windows are searched
all at once: a table of word pairs says how far the search may jump, the last
pair of a window selects the few windows that can end there, and comparing
the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.text import alphanumeric_words, as_bytes
from geopulse.sources.warehouse import ensure_checkpoint_dir

WINDOW_WORDS = 10
#: Windows searched in one pass over the documents; bounds what a task holds in memory.
WINDOWS_PER_PASS = 200_000

FOUND = "struct<n_words: bigint, spans: array<int>, item_ids: array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int32())), ("item_ids", pa.list_(pa.string()))])

Windows = dict[tuple[bytes, ...], set[str]]


class WordSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, windows: Windows):
        self.length = len(next(iter(windows)))
        self.block = min(2, self.length)
        self.furthest = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], Windows] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, self.length + 1):
                pair = window[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.furthest), self.length - end)
            self.ending[window[-self.block :]][window] = items

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurring window, with the items that hold it."""
        shift, furthest, block, length = self.shift, self.furthest, self.block, self.length
        end, last = length, len(words)
        while end <= last:
            pair = tuple(words[end - block : end])
            jump = shift.get(pair, furthest)
            if jump:
                end += jump
                continue
            items = self.ending[pair].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def item_windows(text: bytes, size: int) -> Iterable[tuple[bytes, ...]]:
    """All runs of ``size`` words of an item; a shorter item is one window, an empty one none."""
    words = alphanumeric_words(text)
    if 0 < len(words) < size:
        return [tuple(words)]
    return (tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def window_blocks(benchmark: DataFrame, item_id: str, text: str, size: int, per_pass: int) -> Iterator[list[WordSearch]]:
    """Search tables for the whole benchmark, at most ``per_pass`` windows at a time."""
    block: dict[int, Windows] = defaultdict(dict)
    held = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary"))
    for item, content in rows.toLocalIterator():
        for window in item_windows(bytes(content or b""), size):
            items = block[len(window)].setdefault(window, set())
            if item is not None:
                items.add(item)
            held += 1
            if held == per_pass:
                yield [WordSearch(windows) for windows in block.values()]
                block, held = defaultdict(dict), 0
    yield [WordSearch(windows) for windows in block.values()]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[int]:
    """Union of half-open ranges as a flat list: start, end, start, end, ..."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def search_text(text: bytes, searches: list[WordSearch], before: dict | None) -> dict:
    words = alphanumeric_words(text)
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    if before:
        spans = list(zip(before["spans"][::2], before["spans"][1::2], strict=True))
        items.update(before["item_ids"])
    for search in searches:
        for start, found in search.occurrences(words):
            spans.append((start, start + search.length))
            items |= found
    return {"n_words": len(words), "spans": merge_spans(spans), "item_ids": sorted(items)}


def search_with(shared: Broadcast) -> Callable[[Column, Column], Column]:
    """A column function that searches texts for the windows in ``shared``, adding to earlier results."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = zip(as_bytes(texts), before.to_pylist(), strict=True)
        return pa.array([search_text(content, shared.value, old) for content, old in rows], _FOUND_ARROW)

    return search


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    output: str = "benchmark_passages",
    window_words: int = WINDOW_WORDS,
    windows_per_pass: int = WINDOWS_PER_PASS,
) -> DataFrame:
    """Add to every document the benchmark passages it holds.

    ``output`` is a struct: ``n_words`` of the document, ``spans`` (word ranges
    covered by occurring windows, merged, as start, end, start, end, ...) and
    ``item_ids`` (ids of the items whose windows occur, sorted as text). Every
    row and column of ``docs`` stays; a column already named like ``output`` is
    replaced. A null text has no words. An item without text has no windows;
    one without an id marks words but is not listed. Repeated items count once.

    The benchmark is read in blocks of ``windows_per_pass`` windows. Each block
    is one pass over the documents, which keeps memory bounded for any
    benchmark; results of earlier passes are checkpointed in between.
    """
    spark = docs.sparkSession
    found: Column = F.lit(None).cast(FOUND)
    for k, block in enumerate(window_blocks(benchmark, item_id, item_text, window_words, windows_per_pass)):
        if k:
            ensure_checkpoint_dir(spark)
            docs, found = docs.checkpoint(), F.col(output)
        shared = spark.sparkContext.broadcast(block)
        docs = docs.withColumn(output, search_with(shared)(F.col(text), found))
    return docs


def hit_words(found: Column) -> Column:
    """Number of words covered by the spans of a ``find_passages`` column."""
    spans = found["spans"]
    signed = F.transform(spans, lambda at, i: F.when(i % 2 == 1, at).otherwise(-at).cast("bigint"))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents in which no window of a benchmark item occurs."""
    marked = find_passages(docs, benchmark, text=text, output="__passages")
    return marked.filter(F.size("__passages.spans") == 0).drop("__passages")
