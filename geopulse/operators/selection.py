"""Device and date selections for fleet reports.

A selection is a device filter plus an inclusive date range. Devices can be a
Python list (pushed into the Parquet scan as an ``IN`` filter) or a DataFrame
of ids, such as a saved watchlist, which is applied as a semi join and never
collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.time import ntz_literal

DeviceFilter = Union[None, Sequence[str], DataFrame]


@dataclass(frozen=True)
class Selection:
    """Devices and an inclusive date range.

    ``devices=None`` selects every device; an empty list selects none. A range
    with only ``start`` covers that single day; with neither end, all dates.
    """

    devices: DeviceFilter = None
    start: dt.date | None = None
    end: dt.date | None = None

    def date_range(self) -> tuple[dt.date | None, dt.date | None]:
        if self.start is not None and self.end is None:
            return self.start, self.start
        return self.start, self.end


ALL = Selection()


def watchlist_devices(watchlist: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct ``device_id`` of one saved list (or all lists), compared exactly."""
    rows = watchlist if list_name is None else watchlist.where(F.col("list_name") == F.lit(list_name))
    return rows.select("device_id").where(F.col("device_id").isNotNull()).distinct()


def filter_devices(df: DataFrame, devices: DeviceFilter, col: str = "device_id") -> DataFrame:
    """Keep rows whose ``col`` equals a selected device exactly."""
    if devices is None:
        return df
    if isinstance(devices, DataFrame):
        ids = devices.select(F.col(col).alias("_sel_device")).distinct()
        return df.join(ids, df[col] == ids["_sel_device"], "left_semi")
    values = list(dict.fromkeys(devices))
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def _day_start(d: dt.date) -> Column:
    return ntz_literal(d)


def filter_dates(df: DataFrame, selection: Selection, col: str = "event_date", is_timestamp: bool = False) -> DataFrame:
    """Inclusive date range on a DATE column, or on the date of a zone-less timestamp.

    For a timestamp the range is rewritten as ``[start 00:00, end+1 00:00)`` so
    the Parquet scan can skip row groups by min/max statistics.
    """
    start, end = selection.date_range()
    c = F.col(col)
    if start is not None:
        df = df.where(c >= (_day_start(start) if is_timestamp else F.lit(start)))
    if end is not None:
        if is_timestamp:
            df = df.where(c < _day_start(end + dt.timedelta(days=1)))
        else:
            df = df.where(c <= F.lit(end))
    return df


def select_gold(gold: DataFrame, selection: Selection) -> DataFrame:
    """Gold rows of the selected devices and event dates."""
    return filter_devices(filter_dates(gold, selection, "event_date"), selection.devices)


def select_silver(silver: DataFrame, selection: Selection) -> DataFrame:
    """Silver rows of the selected devices whose event_timestamp falls in the date range."""
    return filter_devices(filter_dates(silver, selection, "event_timestamp", is_timestamp=True), selection.devices)
