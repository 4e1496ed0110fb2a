"""Byte-level helpers that the text operators share.

Texts are handled as UTF-8 bytes: lower-casing bytes changes A-Z only, and
``bytes.split()`` splits at exactly space, tab, line feed, vertical tab, form
feed and carriage return, which is the white space the operators use.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geopulse.sources.warehouse import shared_root

WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
_ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return text.translate(_ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-case runs of anything but white space."""
    return text.lower().split()


def sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows that come in the order of the first one, cut so that equal keys stay together."""
    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        keys = columns[0]
        if not len(keys):
            continue
        # The last key may go on in the next batch, so its rows wait.
        last = int(np.searchsorted(keys, keys[-1]))
        if waiting and (last or waiting[-1][0][-1] != keys[0]):
            waiting.append([column[:last] for column in columns])
            yield [np.concatenate(parts) for parts in zip(*waiting, strict=True)]
            waiting = []
        elif last:
            yield [column[:last] for column in columns]
        waiting.append([column[last:] for column in columns])
    if waiting:
        yield [np.concatenate(parts) for parts in zip(*waiting, strict=True)]


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to a new table in the shared folder and read again; takes less space than a checkpoint."""
    path = f"{shared_root(rows.sparkSession)}/tables/{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rows_with_ids(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in the single column of ``ids``; a missing id counts as one.

    All columns stay. Rows that share an id stay or go together.
    """
    wanted = ids.toDF("__wanted")
    return docs.join(wanted, docs[doc_id].eqNullSafe(wanted["__wanted"]), "left_semi")
