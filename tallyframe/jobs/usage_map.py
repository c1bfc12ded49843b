"""Tile aggregates for a web map of app usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from tallyframe.charts.maps import lat_lon_to_tile, tile_pyramid
from tallyframe.jobs.publishing import open_output, report_counts
from tallyframe.plans.staging import staged
from tallyframe.sources.json_lines import parse_json_lines
from tallyframe.sources.output import Output
from tallyframe.sources.tables import read_validated_table

MAX_ZOOM = 16


def usage_map_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish app event and distinct rider counts per map tile, at zoom levels 0 to 16."""
    target = open_output(spark, output)
    publish_tiles(
        read_validated_table(
            spark, data_dir, "app_log", "log_id", "rider_id", "payload"
        ),
        target,
    )
    return target.read("tiles")


def publish_tiles(app_log: DataFrame, target: Output, max_zoom: int = MAX_ZOOM) -> None:
    """Publish `tiles` partitioned by zoom, and `counts` of events with and without a position."""
    parsed = parse_json_lines(
        app_log, "payload", "geo struct<lat: double, lon: double>"
    )
    tile = lat_lon_to_tile(col("record.geo.lat"), col("record.geo.lon"), max_zoom)
    events = parsed.select("log_id", "rider_id", tile.alias("tile")).distinct()
    observation = Observation()
    events = events.observe(
        observation,
        count("tile").alias("placed"),
        count_if(isnull("tile")).alias("no_position"),
    )
    with staged(events) as deduped, target.run() as run:
        tiles = tile_pyramid(deduped, "tile", "rider_id", max_zoom)
        run.write(
            "tiles",
            tiles.withColumnsRenamed({"n": "events", "members": "riders"}),
            "zoom",
        )
        report_counts(run, **observation.get)
