"""Near-duplicate detection: SuperMinHash signatures, banding, exact verification.

A document is the set of its word shingles. SuperMinHash gives every element a
random order of the signature's slots, and a random value in each step of that
order; a slot keeps the smallest (step, value) that any element brings. Two
documents agree in a slot with a probability equal to the similarity of their
sets, and the estimate varies less than with independent hashes, since no
element takes two slots in one step. Once all slots are taken in a step, no later
one can change them, so most texts need only one or two steps. The orders are affine
maps modulo the prime number of slots, which no task has to store.

Documents that agree in a whole band of slots share a bucket, and may be similar.
In each bucket the first document is compared with the others, on the full sets.
Most documents are then grouped. Where a bucket still holds several groups, their
documents are compared in blocks, and each block returns only the links that join
its groups. So a bucket of many variants never turns into a table of its pairs.

The signatures find a pair at the limit of similarity with a probability of about
one less 4 in ten million; nothing else is left to chance.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.text import as_bytes, spaced_words
from geopulse.operators.components import connected_components
from geopulse.sources.warehouse import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Similarity of linked documents, in percent.
MIN_PERCENT = 85
#: Slots of a signature, a prime number; the bands take the first of them.
SLOTS = 83
BANDS, BAND_SLOTS = 20, 4
#: Shingles whose slots are filled together.
HELD_SHINGLES = 1_000_000
#: Documents of a bucket that are compared with as many others in one go.
BLOCK_ROWS = 1024

_STEP_BITS = np.uint64(57)
_UNUSED = np.uint64(2**64 - 1)
_SIGNED = "struct<n: bigint, digest: binary, bands: array<bigint>>"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over all bits, one to one."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; of the whole sequence if it has fewer words."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        shingles = mixed(shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(shingles)])
    return np.unique(shingles)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of each set, one row of ``slots`` unsigned numbers."""
    ranks = np.full((len(sets), slots), _UNUSED)
    elements = np.concatenate([*sets, np.empty(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    m = np.uint64(slots)
    orders = mixed(elements)
    strides, starts = orders % (m - np.uint64(1)) + np.uint64(1), (orders >> np.uint64(32)) % m
    for step in range(slots):
        values = np.uint64(step) << _STEP_BITS | mixed(elements + np.uint64(step + 1)) >> np.uint64(7)
        places = owners * slots + ((starts + strides * np.uint64(step)) % m).astype(np.int64)
        np.minimum.at(ranks.reshape(-1), places, values)
        unfinished = ranks.max(axis=1) >= np.uint64(step + 1) << _STEP_BITS
        going_on = unfinished[owners]
        if not going_on.any():
            break
        if not going_on.all():
            elements, owners, strides, starts = (column[going_on] for column in (elements, owners, strides, starts))
    return ranks


def band_keys(ranks: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(ranks), 1))
    for slot in range(BAND_SLOTS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + ranks[:, slot : BANDS * BAND_SLOTS : BAND_SLOTS])
    return keys.view(np.int64)


def signed_sets(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """doc_id and, of every text, the set's size, digest and band keys."""

    @F.arrow_udf(_SIGNED)
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        held: list[np.ndarray] = []

        def flush() -> None:
            bands.extend(band_keys(signatures(held)).tolist())
            held.clear()

        for content in as_bytes(texts):
            shingles = shingle_set(content, shingle_words)
            sizes.append(len(shingles))
            digests.append(md5(shingles.tobytes()).digest())
            held.append(shingles)
            if sum(sizes[-len(held) :]) > HELD_SHINGLES:
                flush()
        flush()
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n", "digest", "bands"])

    return docs.select(F.col(doc_id).alias("doc_id"), sign(F.col(text)).alias("set")).select("doc_id", "set.*")


def first_pairs(buckets: DataFrame) -> DataFrame:
    """The first node of each bucket with each of the others, as distinct (a, b)."""
    firsts = buckets.groupBy("key").agg(F.min("node").alias("a"))
    return buckets.join(firsts, "key").where("a < node").select("a", F.col("node").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs of nodes whose shingle sets are similar."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(a.to_pylist(), b.to_pylist(), strict=True):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            out.append(100 * shared >= percent * (len(left) + len(right) - shared))
        return pa.array(out, pa.bool_())

    return pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").where(similar("set_a", "set_b")).select("a", "b")


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # An element that only one set has is in no intersection.
    common = uses[element] > 1
    number = (np.cumsum(uses > 1) - 1)[element[common]]
    owners = owners[common]
    sizes = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, number.max(initial=-1) + 1, BLOCK_ROWS):
        held = np.zeros((len(sets), BLOCK_ROWS), np.float32)
        here = (number >= begin) & (number < begin + BLOCK_ROWS)
        held[owners[here], number[here] - begin] = 1
        sizes += held @ held.T
    return sizes.astype(np.int64)


def spanning_links(linked: np.ndarray, root: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all groups which any of ``linked`` (a square of booleans) connect."""
    links = []
    rest = np.ones(len(root), bool)
    for start in range(len(root)):
        reached = [start] if rest[start] else []
        rest[start] = False
        while reached:
            at = reached.pop()
            same = np.flatnonzero(rest & (root == root[at]))
            found = np.flatnonzero(rest & linked[at] & (root != root[at]))
            links += [(at, other) for other in found.tolist()]
            rest[same] = rest[found] = False
            reached += [*same.tolist(), *found.tolist()]
    return links


def other_links(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within buckets between nodes of different groups, as many as it takes to connect these groups.

    ``groups`` maps nodes to the root of their group; others are their own. A bucket's
    nodes are put in order of their groups and cut into blocks, and two blocks
    meet unless both lie in the same group. So a task holds two blocks at most, and the bulk of a
    large group meets only the blocks with nodes outside it.
    """
    rooted = buckets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # In a bucket of two, the first has met the other.
    spread = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("rows"))
    place = F.row_number().over(Window.partitionBy("key").orderBy("root", "node"))
    open_buckets = rooted.join(spread.where("low < high AND rows > 2").select("key"), "key")
    dealt = open_buckets.withColumn("part", F.floor((place - 1) / BLOCK_ROWS)).checkpoint()
    blocks = dealt.groupBy("key", F.col("part").alias("first")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    others = blocks.toDF("key", "second", "low_2", "high_2")
    meeting = blocks.join(others, "key").where("first <= second AND NOT (low = high AND low_2 = high_2 AND low = low_2)")
    parts = meeting.select("key", "first", "second", F.explode(F.array_distinct(F.array("first", "second"))).alias("part"))

    def compare(met: pa.Table) -> pa.Table:
        node, root = met["node"].to_numpy(), met["root"].to_numpy()
        held = [np.frombuffer(s, np.uint64) for s in met["shingles"].to_pylist()]
        n, shared = np.array([len(s) for s in held]), shared_sizes(held)
        links = spanning_links(100 * shared >= percent * (n[:, None] + n - shared), root)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": node[a], "b": node[b]})

    rows = dealt.join(parts, ["key", "part"]).join(sets, "node")
    return rows.groupBy("key", "first", "second").applyInArrow(compare, "a bigint, b bigint")


def shingle_sets(nodes: DataFrame, docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """The full shingle set of each node (node, digest, first), made again from the text of its first document."""

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array, digests: pa.Array) -> pa.Array:
        # An id that is there twice may stand for another text as well.
        sets = [shingle_set(content, shingle_words).tobytes() for content in as_bytes(texts)]
        return pa.array([s if md5(s).digest() == d else None for s, d in zip(sets, digests.to_pylist(), strict=True)], pa.binary())

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = texts.join(nodes, F.col("doc_id").eqNullSafe(F.col("first"))).select("node", shingles("text", "digest").alias("shingles"))
    return found.where("shingles IS NOT NULL").dropDuplicates(["node"])


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Documents are linked if their shingle sets have at least ``min_percent`` of their
    union in common; ``component_id`` is the smallest doc_id that can be reached. A null
    text or one without words has no shingles and is linked with nothing. Rows
    without an id are grouped like others; a group in which no row has an id has a null component_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = signed_sets(docs, doc_id, text, shingle_words).checkpoint()
    distinct = marked.where("n > 0").groupBy("digest").agg(F.first("bands").alias("bands"), F.min("doc_id").alias("first"))
    nodes = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    buckets = keyed.join(shared, "key").checkpoint()
    asked = nodes.join(buckets.select("node").distinct(), "node").select("node", "digest", "first")
    sets = shingle_sets(asked, docs, doc_id, text, shingle_words).checkpoint()

    links = confirmed(first_pairs(buckets), sets, min_percent).checkpoint()
    more = other_links(buckets, connected_components(links), sets, min_percent)
    roots = connected_components(links.union(more))

    rooted = nodes.select("digest", "node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("digest", "component_id", F.lit(True).alias("grouped"))
    # Without shingles, a document is its own group.
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return marked.join(named, "digest", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Keep the documents with the smallest id of their group, with all columns."""
    kept = near_duplicates(docs, doc_id, **options).where("doc_id <=> component_id").select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, docs[doc_id].eqNullSafe(kept["__kept"]), "left_semi")
