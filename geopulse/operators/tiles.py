"""Fleet activity by web-map tile, for maps that cannot draw one mark per device.

A map at zoom z has 2^z by 2^z square tiles in the Web Mercator projection.
A tile's number at a lower zoom is the same number without its last bits, so
the projection is computed once, at the finest zoom. Readings are first
reduced to one row per device and finest tile; all zooms are rolled up from
these, with devices counted exactly at each. Both steps aggregate before
they shuffle: neither a busy device nor the one tile of zoom 0 fills a task.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZOOMS = (0, 4, 8, 12)
#: The square map ends here, north and south.
MAX_LATITUDE = 85.0511
TILE_KEY = ("zoom", "tile_x", "tile_y")


def activity_map_tiles(readings: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Readings and distinct devices of every tile with activity, at each zoom.

    Column 0 is the westernmost, row 0 the northernmost. Positions outside
    the map have no tile at any zoom.
    """
    finest = max(zooms)
    x = (F.col("longitude") + 180) / 360
    y = (1 - F.asinh(F.tan(F.radians("latitude"))) / pi) / 2
    on_map = (F.abs("latitude") <= MAX_LATITUDE) & (F.col("longitude") >= -180) & (F.col("longitude") < 180)
    placed = readings.where(on_map).select(
        "device_id", F.floor(x * 2**finest).cast("int").alias("x"), F.floor(y * 2**finest).cast("int").alias("y")
    )
    by_device = placed.groupBy("x", "y", "device_id").agg(F.count("*").alias("readings"))
    tiles = F.array(*[
        F.struct(F.lit(zoom).alias("zoom"), F.shiftright("x", finest - zoom).alias("tile_x"), F.shiftright("y", finest - zoom).alias("tile_y"))
        for zoom in zooms
    ])
    rolled_up = by_device.select(F.inline(tiles), "device_id", "readings").groupBy(*TILE_KEY, "device_id").agg(F.sum("readings").alias("readings"))
    return rolled_up.groupBy(*TILE_KEY).agg(F.sum("readings").alias("readings"), F.count("*").alias("devices"))
