"""Toxicity by a linear-chain conditional random field over words.

The field tags every word as toxic or not. A word's own weight comes from the
word and the parts it begins or ends with, so that inflected and new forms are
recognised; transitions make neighbours of toxic words likelier to be toxic.
Forward and backward messages give each word's marginal probability. A document scores the highest of them, and words above one half are
reported as offending spans.

Only documents carry labels. Words are labelled from them first: a word is
toxic in a toxic document if it, or a part of it, marks toxic documents and
hardly ever occurs in clean ones.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.text import alphanumeric_words, as_bytes

#: Labelled documents of each class that the field is fitted on.
SAMPLE_PER_CLASS = 1500
FEATURE_BITS = 18
STEPS = 60
#: Training texts are cut into sequences of this many words, so that all are walked side by side.
SEQUENCE_WORDS = 200
TOXIC_WORD = 0.5
#: Text whose words are held at once.
SLICE_BYTES = 4 << 20
#: Toxic documents that a feature must explain to count as a mark.
LEAST_DOCS = 3

SCORED = "struct<score: double, spans: array<int>>"
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class Field(NamedTuple):
    """Weights of word features, and the odds of each transition against staying clean."""

    weights: np.ndarray
    bias: float
    start: float
    stop: float
    stay: float


def word_features(word: bytes) -> list[bytes]:
    """The word, its beginnings of four to six bytes and its last four bytes."""
    parts = [b"=" + word]
    parts += [b"^" + word[:n] for n in (4, 5, 6) if len(word) >= n]
    return [*parts, b"$" + word[-4:]] if len(word) > 4 else parts


def feature_ids(word: bytes) -> list[int]:
    return [zlib.crc32(feature) >> (32 - FEATURE_BITS) for feature in word_features(word)]


def messages(odds: np.ndarray, lengths: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state at every word of many sequences.

    ``odds`` holds the sequences one after another. All sequences are walked
    at the same time, longest first, so that a step is one array operation.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    start, stop, stay = np.exp([field.start, field.stop, field.stay])
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    last = np.zeros(0)
    for t, n in enumerate(active):
        at = begins[:n] + t
        before = last[:n]
        last = odds[at] * ((start + before * stay) / (1 + before * stop) if t else 1.0)
        forward[at] = last
    for t in range(len(active) - 1, 0, -1):
        after = begins[: active[t]] + t
        later = odds[after] * backward[after]
        backward[after - 1] = (stop + stay * later) / (1 + start * later)
    return forward, backward


def word_probabilities(weights: np.ndarray, lengths: np.ndarray, field: Field) -> np.ndarray:
    """Marginal probability of the toxic state for every word."""
    forward, backward = messages(np.exp(np.clip(weights, -30, 30)), lengths, field)
    both = forward * backward
    return both / (1 + both)


def toxic_marks(texts: list[list[bytes]], toxic: list[int]) -> set[bytes]:
    """Features that explain why toxic documents are toxic.

    They hardly occur in clean documents, and each is the most frequent one
    among toxic documents that no earlier one explains. Chance words that
    near copies of one toxic document share are therefore not taken: the
    copies are explained already.
    """
    clean: Counter[bytes] = Counter()
    holders: dict[bytes, set[int]] = defaultdict(set)
    for number, (words, label) in enumerate(zip(texts, toxic, strict=True)):
        features = {feature for word in set(words) for feature in word_features(word)}
        if label:
            for feature in features:
                holders[feature].add(number)
        else:
            clean.update(features)
    share = (len(toxic) - sum(toxic) + 1) / (sum(toxic) + 1)
    queue = [(-len(found), feature) for feature, found in holders.items() if len(found) >= LEAST_DOCS and clean[feature] <= 0.02 * len(found) * share]
    heapify(queue)
    marks: set[bytes] = set()
    explained: set[int] = set()
    while queue:
        _, feature = heappop(queue)
        new = len(holders[feature] - explained)
        if new < LEAST_DOCS:
            continue
        if queue and (-new, feature) > queue[0]:
            heappush(queue, (-new, feature))
            continue
        marks.add(feature)
        explained |= holders[feature]
    return marks


def label_words(texts: list[list[bytes]], toxic: list[int]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words with their numbers, then each word's number and label, and the lengths of the texts."""
    marks = toxic_marks(texts, toxic)
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(word, len(numbers)) for words in texts for word in words], np.int64)
    marked = np.array([not marks.isdisjoint(word_features(word)) for word in numbers], bool)
    lengths = np.array([len(words) for words in texts], np.int64)
    return numbers, flat, marked[flat] & np.repeat(np.array(toxic, bool), lengths), lengths


def fit_field(texts: list[bytes], toxic: list[int], steps: int = STEPS) -> Field:
    """Fit the field to labelled texts by gradient ascent on the likelihood of the word labels."""
    size = 1 << FEATURE_BITS
    pairs = {(text, label) for text, label in zip(texts, toxic, strict=True) if text.strip()}
    ordered = sorted(pairs)
    numbers, flat, labels, text_lengths = label_words([alphanumeric_words(text) for text, _ in ordered], [label for _, label in ordered])
    if not labels.any():
        return Field(np.zeros(size, np.float32), -20.0, 0.0, 0.0, 0.0)
    lengths = np.array([min(SEQUENCE_WORDS, n - at) for n in text_lengths for at in range(0, n, SEQUENCE_WORDS)], np.int64)
    ids = [feature_ids(word) for word in numbers]
    feature_of = np.concatenate(ids)
    word_of = np.repeat(np.arange(len(ids)), [len(found) for found in ids])
    first = np.zeros(len(flat), bool)
    first[(np.cumsum(lengths) - lengths)] = True
    inner = np.flatnonzero(~first)
    seen = np.array([np.sum(~labels[inner - 1] & labels[inner]), np.sum(labels[inner - 1] & ~labels[inner]), np.sum(labels[inner - 1] & labels[inner])], float)
    # The last four parameters are the bias and the transitions: start, stop and stay.
    values = np.zeros(size + 4)
    values[size] = -5.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        field = Field(values[:size], *values[size:])
        by_word = np.bincount(word_of, values[feature_of], len(ids)) + field.bias
        odds = np.exp(np.clip(by_word, -30, 30))[flat]
        forward, backward = messages(odds, lengths, field)
        both = forward * backward
        missing = labels - both / (1 + both)
        later = odds[inner] * backward[inner]
        before = forward[inner - 1]
        moves = np.stack([np.exp(field.start) * later, np.exp(field.stop) * before, np.exp(field.stay) * before * later])
        moves /= 1 + moves.sum(axis=0)
        missing_of_word = np.bincount(flat, missing, len(ids))
        gradient = np.concatenate([np.bincount(feature_of, missing_of_word[word_of], size), [missing.sum()], seen - moves.sum(axis=1)])
        gradient -= 0.01 * values
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    return Field(values[:size].astype(np.float32), *map(float, values[size:]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", per_class: int = SAMPLE_PER_CLASS) -> Field:
    """Fit a field on up to ``per_class`` labelled documents of each class, chosen by the hash of their id.

    ``labels`` has the columns doc_id and toxic (0 or 1; others are ignored).
    Leave out of it whatever the field must not learn from. Without toxic
    examples every document scores about zero.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)").distinct()
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    sample = chosen[0].union(chosen[1])
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("text", "toxic").collect()
    return fit_field([bytes(row.text or b"") for row in rows], [row.toxic for row in rows])


def toxic_spans(text: bytes, probabilities: np.ndarray) -> list[int]:
    """Character ranges of the words that are likelier toxic than not, as start, end, start, end, ..."""
    places = [match.span() for match in _WORD.finditer(text)]
    found: list[int] = []
    characters = counted = 0
    for i in np.flatnonzero(probabilities > TOXIC_WORD):
        for at in places[i]:
            characters += len(text[counted:at].decode())
            counted = at
            found.append(characters)
    return found


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in runs of about SLICE_BYTES, since their words take far more memory than they do."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text)
        if held > SLICE_BYTES:
            yield texts[start : i + 1]
            start, held = i + 1, 0
    yield texts[start:]


def score_batch(texts: list[bytes], field: Field, weight_of: Callable[[bytes], float]) -> tuple[list[float], list[list[int]]]:
    words = [alphanumeric_words(text) for text in texts]
    lengths = np.array([len(found) for found in words], np.int64)
    weights = np.array([weight_of(word) for found in words for word in found], np.float64)
    probabilities = word_probabilities(weights, lengths, field)
    scores, spans = [], []
    for text, end, n in zip(texts, np.cumsum(lengths), lengths, strict=True):
        own = probabilities[end - n : end]
        scores.append(float(own.max()) if n else 0.0)
        spans.append(toxic_spans(text, own) if scores[-1] > TOXIC_WORD else [])
    return scores, spans


def toxicity(text: Column, shared: Broadcast) -> Column:
    """``score`` (0 to 1) and toxic ``spans`` of each text; null and empty texts score zero."""

    @F.arrow_udf(SCORED)
    def of_texts(texts: pa.Array) -> pa.Array:
        field = shared.value

        @lru_cache(maxsize=200_000)
        def weight_of(word: bytes) -> float:
            return float(field.weights[feature_ids(word)].sum()) + field.bias

        scores: list[float] = []
        spans: list[list[int]] = []
        for part in slices(as_bytes(texts)):
            of_part = score_batch(part, field, weight_of)
            scores += of_part[0]
            spans += of_part[1]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(pa.int32()))], ["score", "spans"])

    return of_texts(text)


def with_toxicity(docs: DataFrame, field: Field, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the struct ``output`` with the score and the toxic spans of every document."""
    return docs.withColumn(output, toxicity(F.col(text), docs.sparkSession.sparkContext.broadcast(field)))
