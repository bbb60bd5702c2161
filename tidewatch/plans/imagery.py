"""Imagery jobs: from stored band tiles to NDVI, aligned change images,
changed patches, model scores and written event files; plus the display,
catalogue and archive views.

Change jobs read only the scene dates being compared: the date pairs are
computed from the grid table first, and the tile scan is filtered on those
dates, which Parquet partition pruning or row-group statistics serve.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import imagery as im
from tidewatch.operators import loading as ld
from tidewatch.operators import model as md
from tidewatch.operators import raster as rs
from tidewatch.operators import scenes as sc
from tidewatch.plans.ingestion import load_new_events
from tidewatch.session import path_exists, run_dir
from tidewatch.sources import event_files as efiles
from tidewatch.sources.tables import read_table

LOG = logging.getLogger(__name__)
PATCH_SIZE = 512
THRESHOLD = 0.15
PATCH_KEYS = ["aoi_name", "date_old", "date_new", "row_px", "col_px"]


class ChangeContext:
    """Tiles and grids of the date pairs under comparison."""

    def __init__(self, spark: SparkSession, tables_dir: str, backfill: bool = False,
                 patch_size: int = PATCH_SIZE, threshold: float = THRESHOLD,
                 tiles: DataFrame | None = None, grids: DataFrame | None = None):
        """``tiles`` and ``grids`` take the place of the stored tables."""
        self.spark = spark
        self.tiles_all = read_table(spark, tables_dir, "band_tiles") if tiles is None else tiles
        self.grids = read_table(spark, tables_dir, "raster_grids") if grids is None else grids
        self.pairs = rs.latest_date_pair(rs.scene_dates(self.grids), backfill)
        self.patch_size = patch_size
        self.threshold = threshold
        self._deltas = None
        needed = (self.pairs.select("aoi_name", F.col("date_old").alias("scene_date"))
                  .unionByName(self.pairs.select("aoi_name", F.col("date_new").alias("scene_date"))).distinct())
        # One row per area and date pair: collected once to push the dates into
        # the tile scan and to know which pairs share a grid.
        seen = rs.pair_grids(self.grids, self.pairs).select("date_old", "date_new", "_same").collect()
        self.kinds = {bool(r["_same"]) for r in seen}
        dates = sorted({r["date_old"] for r in seen} | {r["date_new"] for r in seen})
        self.tiles = (self.tiles_all.where(F.col("scene_date").isin(dates))
                      .join(needed, ["aoi_name", "scene_date"], "left_semi"))

    def ndvi(self) -> DataFrame:
        return rs.ndvi(self.tiles)

    def aligned(self) -> DataFrame:
        nd_tiles, nd_px = rs.ndvi_parts(self.tiles)
        return rs.align_to_grid(nd_px, self.grids, self.pairs, nd_tiles)

    def deltas(self) -> rs.ChangeDeltas:
        """The pairs' NDVI changes, as one lazy plan (for a single use)."""
        return rs.ChangeDeltas(self.tiles, self.grids, self.pairs, self.kinds)

    def loose_tiles(self) -> bool:
        """Whether some tile has no partner of the same extent in the other band or, on the same grid, on the other date.

        Only such tiles are compared by pixels.  The extents tell, so no pixels are read."""
        held = self.tiles.where(F.col("band").isin(rs.RED, rs.NIR)).select(*rs.SCENE, "band", *rs.TILE_KEY).distinct()
        bands = held.groupBy(*rs.SCENE, *rs.TILE_KEY).count()
        same = rs.pair_grids(self.grids, self.pairs).where("_same").select(*rs.PAIR)
        old, new = (same.join(bands.select("aoi_name", F.col("scene_date").alias(date), *rs.TILE_KEY), ["aoi_name", date])
                    .select(*rs.PAIR, *rs.TILE_KEY) for date in ("date_old", "date_new"))
        dates = old.unionByName(new).groupBy(*rs.PAIR, *rs.TILE_KEY).count()
        return not bands.select("count").unionByName(dates.select("count")).where("count < 2").isEmpty()

    def staged_deltas(self) -> rs.ChangeDeltas:
        """The pairs' NDVI changes, computed once and written to a staging
        table of this run, for jobs that read them more than once."""
        if self._deltas is None:
            out = run_dir(self.spark, "change-deltas")
            cd = self.deltas()
            cd.tiles.write.mode("overwrite").parquet(f"{out}/tiles")
            loose = cd.pixels if self.loose_tiles() else cd.pixels.where("false")
            loose.write.mode("overwrite").parquet(f"{out}/pixels")
            self._deltas = rs.ChangeDeltasView(self.spark.read.parquet(f"{out}/tiles"),
                                               self.spark.read.parquet(f"{out}/pixels"))
        return self._deltas

    def changed(self) -> DataFrame:
        return self.deltas().changed(self.patch_size, self.threshold)

    def changed_values(self) -> DataFrame:
        """Changed patches with their deltas; only the changed patches' tiles
        are unpacked to pixels."""
        cd = self.staged_deltas()
        stats = cd.patch_stats(self.patch_size)
        keep = ~F.isnan("mean_delta") & (F.col("mean_delta") >= F.lit(float(self.threshold)))
        changed = stats.where(keep)
        return rs.patch_values(cd.pixels_of(changed, self.patch_size), self.patch_size)

    def dataset(self) -> DataFrame:
        return rs.patch_dataset(self.deltas().all_pixels(), self.patch_size, self.threshold)


def tile_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored tile unpacked to one row per pixel."""
    return rs.tile_pixels(read_table(spark, tables_dir, "band_tiles"))


def ndvi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pixel NDVI of every area and scene date."""
    return rs.ndvi(read_table(spark, tables_dir, "band_tiles"))


def scene_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct scene dates per area."""
    return rs.scene_dates(read_table(spark, tables_dir, "raster_grids"))


def latest_date_pair(spark: SparkSession, tables_dir: str, backfill: bool = False) -> DataFrame:
    """Per area, the two newest scene dates to compare."""
    return rs.latest_date_pair(rs.scene_dates(read_table(spark, tables_dir, "raster_grids")), backfill)


def raster_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct storage keys of the stored band rasters."""
    return rs.raster_inventory(read_table(spark, tables_dir, "raster_grids"))


def before_after_scenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The before and after rasters to show for every change event."""
    inv = rs.raster_inventory(read_table(spark, tables_dir, "raster_grids"))
    return rs.before_after_scenes(read_table(spark, tables_dir, "anomaly_events"), inv)


def align_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newer scene's NDVI on the older scene's grid, per latest date pair."""
    return ChangeContext(spark, tables_dir).aligned()


def changed_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """512-pixel patches whose mean NDVI change reaches 0.15, per latest pair."""
    return ChangeContext(spark, tables_dir).changed()


def patch_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patch of the latest pairs as a labelled fixed-size example; the
    count of patches per label is logged.  The examples are written once to
    the run folder and read back, so the count does not recompute them."""
    out = run_dir(spark, "patch-dataset")
    ChangeContext(spark, tables_dir).dataset().write.mode("overwrite").parquet(out)
    data = spark.read.parquet(out)
    counts = {r.label: r.patches for r in rs.label_counts(data).collect()}  # at most two rows
    LOG.info("patch dataset: %d changed (label 1), %d unchanged (label 0)", counts.get(1, 0), counts.get(0, 0))
    return data


def patch_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of training patches per label."""
    return rs.label_counts(ChangeContext(spark, tables_dir).dataset())


def train_patch_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the patch classifier, store it, load it back and score the training
    patches with the loaded model (checked equal to the fitted one)."""
    out = run_dir(spark, "patch-model")
    data = ChangeContext(spark, tables_dir).dataset()
    data.write.mode("overwrite").parquet(f"{out}/dataset")
    data = spark.read.parquet(f"{out}/dataset")
    model = md.fit_patch_model(data)
    md.save_model(model, f"{out}/model")
    loaded = md.load_model(f"{out}/model")
    fitted = md.score_with_model(model, data, PATCH_KEYS)
    scored = md.score_with_model(loaded, data, PATCH_KEYS)
    diff = (fitted.alias("a").join(scored.alias("b"), PATCH_KEYS)
            .where(F.col("a.probability") != F.col("b.probability")).limit(1).count())
    if diff:
        raise RuntimeError("the stored patch model scores differently from the fitted one")
    return scored


def score_patches(spark: SparkSession, tables_dir: str, weights=None) -> DataFrame:
    """Convolutional-network probability for every changed patch."""
    weights = weights if weights is not None else md.init_weights(0)
    cv = ChangeContext(spark, tables_dir).changed_values()
    return md.score_patches(cv, weights, PATCH_KEYS, values_col="deltas")


def scored_events(changed_values: DataFrame, weights, patch_size: int) -> DataFrame:
    """Events of changed patches: change score, model score and confidence.

    The patch statistics ride along through the scoring pass, so the changed
    patches are read once."""
    cv = changed_values.select(*PATCH_KEYS, F.round("mean_delta", 4).alias("mean_delta"),
                               F.round(F.array_max("deltas"), 4).alias("max_delta"), "deltas")
    j = md.score_patches(cv, weights, [*PATCH_KEYS, "mean_delta", "max_delta"], values_col="deltas")
    ndvi_score = F.least(F.col("mean_delta"), F.lit(1.0))
    return j.select(*PATCH_KEYS, F.lit(patch_size).alias("patch_size"), "mean_delta", "max_delta",
                    ndvi_score.alias("ndvi_score"), "cnn_score",
                    F.round((ndvi_score + F.col("cnn_score")) / 2.0, 4).alias("confidence"),
                    F.current_timestamp().alias("detected_at"))


def detect_change(spark: SparkSession, tables_dir: str, backfill: bool = False, weights=None,
                  patch_size: int = PATCH_SIZE, threshold: float = THRESHOLD,
                  output: str | None = None, tiles: DataFrame | None = None, grids: DataFrame | None = None) -> DataFrame:
    """The imagery job end to end: tiles of the compared dates -> NDVI ->
    alignment -> changed patches -> model scores -> one event file per area and
    date pair (replacing earlier ones; none for a pair without change).
    Returns the events of this run's pairs, read back from their files."""
    out = output or run_dir(spark, "detect-change")
    ctx = ChangeContext(spark, tables_dir, backfill, patch_size, threshold, tiles, grids)
    weights = weights if weights is not None else md.init_weights(0)
    # Scores are staged once so that the model runs once per changed patch.
    scored_events(ctx.changed_values(), weights, patch_size).write.mode("overwrite").parquet(f"{out}-scored")
    events = spark.read.parquet(f"{out}-scored")
    efiles.write_event_files(events, out)
    if events.isEmpty():
        return events.select(*PATCH_KEYS, "patch_size", "mean_delta", "max_delta", "ndvi_score", "cnn_score",
                             "confidence", "detected_at")
    stored = efiles.read_event_records(efiles.read_event_file_store(spark, out))
    stored = stored.join(events.select("aoi_name", "date_old", "date_new").distinct(),
                         ["aoi_name", "date_old", "date_new"], "left_semi")
    return stored.select("aoi_name", "date_old", "date_new", "row_px", "col_px", "patch_size", "mean_delta",
                         "max_delta", "ndvi_score", "cnn_score", "confidence", "detected_at")


def detect_change_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between all consecutive scenes of every area, in patches of 64 pixels."""
    return detect_change(spark, tables_dir, backfill=True, patch_size=64)


def scenes_to_events(spark: SparkSession, tables_dir: str, table: str | None = None, weights=None) -> DataFrame:
    """From delivered scenes to the event table: prepare, compare all consecutive dates, score, write event files, load.

    ``table`` is the folder of the event table; without one, the run starts with an empty
    table.  Returns this run's events as the table holds them.  Loading is by key, so
    running the job again adds nothing.
    """
    out = run_dir(spark, "scenes-to-events")
    table = table or f"{out}/anomaly_events"
    if not path_exists(spark, table):
        read_table(spark, tables_dir, "anomaly_events").select(*ld.EVENT_COLUMNS).limit(0).write.parquet(table)
    tiles, grids = prepare(spark, tables_dir, f"{out}/prepared")
    found = detect_change(spark, tables_dir, True, weights, output=f"{out}/files", tiles=tiles, grids=grids)
    if found.isEmpty():
        return found
    load_new_events(spark, efiles.read_event_records(efiles.read_event_file_store(spark, f"{out}/files")), table, f"{out}/loaded")
    return spark.read.parquet(table).join(found.select(*PATCH_KEYS), PATCH_KEYS, "left_semi").select(*found.columns)


def _pixels(spark, tables_dir) -> DataFrame:
    return rs.tile_pixels(read_table(spark, tables_dir, "band_tiles"))


def contrast_stretch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """8-bit display colours of every scene, stretched at its 2nd-98th percentiles."""
    ch = rs.display_channels(read_table(spark, tables_dir, "band_tiles"))
    return rs.stretch(ch, rs.stretch_limits(ch))


def stretch_limits_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of every scene next to its 2nd and 98th percentile."""
    return rs.occurring_stretch_limits(rs.display_channels(read_table(spark, tables_dir, "band_tiles")))


def scene_overviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour previews of every scene at most 900 px a side, with patch boxes."""
    return im.scene_overviews(read_table(spark, tables_dir, "band_tiles"), read_table(spark, tables_dir, "raster_grids"),
                              read_table(spark, tables_dir, "anomaly_events"))


def patch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of missing and bright pixels, and nearness to the edge, of both crops of every event."""
    return before_after_quality(spark, tables_dir).drop("nodata_level", "bright_level")


def quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning levels of both crops of every event."""
    return before_after_quality(spark, tables_dir).drop("nodata_fraction", "bright_fraction")


def before_after_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings for the before and the after crop of every event."""
    return im.before_after_quality(read_table(spark, tables_dir, "band_tiles"), read_table(spark, tables_dir, "raster_grids"),
                                   read_table(spark, tables_dir, "anomaly_events"), before_after_scenes(spark, tables_dir))


def reproject_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every band raster warped to geographic coordinates, nearest neighbour."""
    return im.reproject_bands(_pixels(spark, tables_dir), read_table(spark, tables_dir, "raster_grids"))


def prepare(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Prepare all delivered rasters below ``out``: tiles by scene date and band, and their grids."""
    placed = im.prepared_grids(read_table(spark, tables_dir, "scene_grids"), read_table(spark, tables_dir, "aoi_boxes"))
    placed.write.parquet(f"{out}/placed")
    placed = spark.read.parquet(f"{out}/placed")
    im.stored_grids(placed).write.parquet(f"{out}/grids")
    tiles = im.prepare_tiles(read_table(spark, tables_dir, "scene_tiles"), placed)
    write_band_tiles(tiles, f"{out}/tiles")
    return (spark.read.schema(tiles.schema).parquet(f"{out}/tiles").select(*tiles.columns), spark.read.parquet(f"{out}/grids"))


def prepare_scenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproject every delivered raster, clip it to its area, and store its tiles by date and band, and its grid."""
    return prepare(spark, tables_dir, run_dir(spark, "prepared-scenes"))[0]


def clip_to_aoi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every band raster cropped to its area's box, pixels rebased."""
    return im.clip_to_aoi(read_table(spark, tables_dir, "band_tiles"), read_table(spark, tables_dir, "raster_grids"),
                          read_table(spark, tables_dir, "aoi_boxes"))


def write_band_tiles(tiles: DataFrame, root: str, dates=None) -> None:
    """Store tiles partitioned by scene date and band, replacing only the
    partitions being written."""
    t = tiles if dates is None else tiles.where(F.col("scene_date").isin(list(dates)))
    (t.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scene_date", "band").parquet(root))


def read_band_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Tiles stored by :func:`write_band_tiles`, with the table's column order."""
    from tidewatch.sources.tables import SCHEMAS
    df = spark.read.option("basePath", root).schema(SCHEMAS["band_tiles"]).parquet(root)
    return df.select(*SCHEMAS["band_tiles"].fieldNames())


def write_band_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every tile, write the newest date again (replacing it only), read back."""
    out = run_dir(spark, "band-tiles")
    tiles = read_table(spark, tables_dir, "band_tiles")
    write_band_tiles(tiles, out)
    newest = tiles.agg(F.max("scene_date")).first()[0]
    if newest is not None:
        write_band_tiles(tiles, out, [newest])
    return read_band_tiles(spark, out)


def scene_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scene date of every catalogue product, from its name."""
    return sc.scene_keys(read_table(spark, tables_dir, "scene_catalog"))


def search_scenes(spark: SparkSession, tables_dir: str, days_back: int = 30, k: int = 5) -> DataFrame:
    """Per area, the newest matching scenes of the last 30 days as of the
    latest catalogue publication, and the chosen one."""
    cat = read_table(spark, tables_dir, "scene_catalog")
    as_of = cat.agg(F.max("publication_date")).scalar()
    return sc.search_scenes(cat, read_table(spark, tables_dir, "aoi_boxes"), as_of, days_back, k)


def extract_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The red and near-infrared members of every downloaded archive."""
    return sc.extract_bands(read_table(spark, tables_dir, "scene_archives"))


def latest_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive processed next: the most recently modified one."""
    return sc.latest_archive(read_table(spark, tables_dir, "scene_archives"))
