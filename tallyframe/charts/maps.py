"""Density tiles for web maps, in the Web Mercator projection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    least,
    lit,
    radians,
    sequence,
    tan,
    when,
)

from tallyframe.columns import record
from tallyframe.functions.numbers import ratio
from tallyframe.plans.staging import stage

MAX_LATITUDE, MAX_LONGITUDE = 85, 180


def lat_lon_to_tile(lat: Column, lon: Column, zoom: int) -> Column:
    """Convert a position in degrees to tile coordinates `x` and `y`, or null if out of bounds."""
    size = 2**zoom
    coords = {
        "x": size * (lon + 180) / 360,
        "y": size * (1 - asinh(tan(radians(lat))) / math.pi) / 2,
    }
    tile = {
        axis: least(floor(c), lit(size - 1)).cast("int") for axis, c in coords.items()
    }
    return when(
        (F.abs(lat) <= MAX_LATITUDE) & (F.abs(lon) <= MAX_LONGITUDE), record(**tile)
    )


def tile_pyramid(df: DataFrame, tile: str, member: str, max_zoom: int) -> DataFrame:
    """Return the non-empty tiles at each zoom level from 0 to `max_zoom`, the level of `tile`.

    Each tile has a row count `n`, a count of distinct non-null `members`, and an `intensity`, which
    is `n` divided by the maximum at that zoom level. Rows are pre-aggregated by tile and member
    before being exploded across zoom levels.
    """
    base_counts = (
        df.filter(col(tile).isNotNull())
        .groupBy(f"{tile}.x", f"{tile}.y", member)
        .count()
    )
    exploded = base_counts.withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
    coords = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}") for axis in "xy"
    ]
    counts = exploded.groupBy("zoom", *coords).agg(
        F.sum("count").alias("n"), count_distinct(member).alias("members")
    )
    tiles = stage(counts)
    max_counts = tiles.groupBy("zoom").agg(F.max("n").alias("_most"))
    joined = tiles.join(broadcast(max_counts), "zoom")
    return joined.select(*tiles.columns, ratio("n", "_most").alias("intensity"))
