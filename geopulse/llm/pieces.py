"""SentencePiece encoding and decoding with a table of distinct chunks.

The tokenizer marks word starts by turning every space into the marker U+2581.
When no piece of the model has anything before a marker, no merge can cross
from one marked word into the next. Text is then cut before each run of
markers, every distinct chunk is segmented once, and the ids are put back
together by position. Texts repeat their words, so most chunks are found in
the table.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.text import sha256_hex

MARKER = "▁"
#: Bytes of chunk text that a task keeps segmented; a full table is emptied, which changes no result.
TABLE_BYTES = 16 << 20

_CHUNK = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")


def pieces_stay_in_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece has a marker after another character."""
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return not any(MARKER in piece.lstrip(MARKER) for piece in pieces)


class ChunkEncoder:
    """Encodes texts exactly as the model does, segmenting each distinct chunk once."""

    def __init__(self, model: bytes, table_bytes: int = TABLE_BYTES):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        sample = f"a  b{MARKER} \ufb01\u3000c "
        marks_spaces_only = self.model.normalize(sample) == MARKER + sample.replace(" ", MARKER)
        self.by_chunk = marks_spaces_only and pieces_stay_in_words(self.model)
        self.table_bytes = table_bytes
        self.table: dict[str, list[int]] = {}
        self.held = 0

    def segment(self, chunk: str) -> list[int]:
        # The model itself puts the first marker before a text.
        ids = self.model.encode(chunk[1:]) if len(chunk) > 1 else [self.model.piece_to_id(MARKER)]
        if self.held > self.table_bytes:
            self.table.clear()
            self.held = 0
        self.table[chunk] = ids
        self.held += len(chunk) + 100
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if not self.by_chunk:
            return self.model.encode(text)
        known, segment = self.table.get, self.segment
        chunks = _CHUNK.findall(MARKER + text.replace(" ", MARKER))
        return list(chain.from_iterable([known(chunk) or segment(chunk) for chunk in chunks]))


def _encoder(model_file: str, table_bytes: int, docs: DataFrame) -> Callable[[], ChunkEncoder]:
    """Ships the model's bytes to the tasks; each worker process builds one encoder."""
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    built: list[ChunkEncoder] = []

    def get() -> ChunkEncoder:
        if not built:
            built.append(ChunkEncoder(shared.value, table_bytes))
        return built[0]

    return get


def _strings(texts: pa.Array) -> list[str]:
    return [text or "" for text in texts.to_pylist()]


def piece_ids(docs: DataFrame, text: Column, model_file: str, table_bytes: int = TABLE_BYTES) -> Column:
    """Ids of each text with the end id, as ``array<int>``; a null text has the end id only.

    ``model_file`` is read on the driver; any SentencePiece model works. One whose
    pieces cross word markers, or that rewrites its input, encodes whole texts.
    """
    get = _encoder(model_file, table_bytes, docs)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = get()
        end = [encoder.model.eos_id()]
        return pa.array([encoder.encode(text) + end for text in _strings(texts)], pa.list_(pa.int32()))

    return encode(text)


def decoded_text(docs: DataFrame, ids: Column, model_file: str) -> Column:
    """The text that the model makes of each row's ids; null ids give an empty text."""
    get = _encoder(model_file, TABLE_BYTES, docs)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        model = get().model
        return pa.array([model.decode(row) if row else "" for row in rows.to_pylist()], pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, text: Column, model_file: str, table_bytes: int = TABLE_BYTES, keep_ids: bool = False) -> Column:
    """Encode and decode in one step, with digests of both results.

    A struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a
    space), ``decoded_sha256`` and ``ids``, which are null unless ``keep_ids``
    asks for them; otherwise they never leave the task.
    """
    get = _encoder(model_file, table_bytes, docs)
    fields = [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("ids", pa.list_(pa.int32()))]

    def both_ways(encoder: ChunkEncoder, content: str) -> tuple[int, str, str, list[int] | None]:
        ids = [*encoder.encode(content), encoder.model.eos_id()]
        decoded = encoder.model.decode(ids)
        return len(ids), sha256_hex(" ".join(map(str, ids)).encode()), sha256_hex(decoded.encode()), ids if keep_ids else None

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string, ids: array<int>>")
    def both(texts: pa.Array) -> pa.Array:
        encoder = get()
        columns = list(zip(*(both_ways(encoder, content) for content in _strings(texts)), strict=True)) or [[] for _ in fields]
        arrays = [pa.array(column, kind) for column, (_, kind) in zip(columns, fields, strict=True)]
        return pa.StructArray.from_arrays(arrays, [name for name, _ in fields])

    return both(text)
