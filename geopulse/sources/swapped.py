"""A small table that is replaced whole, again and again, and is never lost.

Plain Parquet replaces a folder by deleting it first, so a writer that dies
at the wrong moment loses the table. Here each new version goes into the
older of two folders while the newer one stays as it is. A one-row table with
the version's number is written after it and makes it the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopulse.sources.warehouse import Warehouse


class SwappedTable:
    """The table ``name`` of a layer, kept in two folders that take turns. One writer at a time."""

    def __init__(self, wh: Warehouse, layer: str, name: str, schema: str):
        self.wh, self.layer, self.name, self.schema = wh, layer, name, schema

    def _versions(self) -> dict[int, int]:
        """Version number of each folder whose last write was finished."""
        marks = {side: f"{self.name}_version_{side}" for side in (0, 1)}
        return {side: self.wh.read(self.layer, mark).first()[0] for side, mark in marks.items() if self.wh.exists(self.layer, mark)}

    def read(self) -> DataFrame:
        """The current version; no rows before the first one is written."""
        versions = self._versions()
        if not versions:
            return self.wh.spark.createDataFrame([], self.schema)
        return self.wh.read(self.layer, f"{self.name}_{max(versions, key=versions.get)}", self.schema)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows``, which may be derived from the current version, the next one."""
        versions = self._versions()
        side = 1 - max(versions, key=versions.get) if versions else 0
        self.wh.overwrite(rows, self.layer, f"{self.name}_{side}")
        version = self.wh.spark.createDataFrame([(max(versions.values(), default=0) + 1,)], "version bigint")
        self.wh.overwrite(version.coalesce(1), self.layer, f"{self.name}_version_{side}")
