"""Band rasters from image files, through a supplied decoder.

Image codecs are not part of this library: ``tiles_from_files`` lists files
with Spark's ``binaryFile`` source and calls a decoder (bytes -> 2-D array) on
the executors inside ``mapInPandas``.  Each file is one task-local decode,
cut at once into tiles of ``tile`` pixels, so no raster is ever held whole
anywhere but in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import SCHEMAS

# Storage keys look like <date>/<aoi>_<date>_<band>.<ext>
KEY_PATTERN = r"([0-9]{8})/(.+)_([0-9]{8})_(B[0-9A]+)\.[A-Za-z0-9]+$"


def _ship_by_value(decoder: Callable) -> None:
    """Send this module and the decoder's module to executors by value, so the
    workers need no installed copy of either."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    module = sys.modules.get(getattr(decoder, "__module__", "") or "")
    if module is not None and module.__name__ not in ("builtins", "__main__") \
            and not module.__name__.startswith(("numpy", "pandas", "pyspark")):
        cloudpickle.register_pickle_by_value(module)


def tiles_from_files(spark: SparkSession, path: str, decoder: Callable[[bytes], np.ndarray],
                     tile: int = 128, glob: str | None = None) -> DataFrame:
    """Band tiles of every raster file under ``path`` whose key gives the
    area, date and band; other files are skipped."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    files = files.select(F.regexp_extract("path", KEY_PATTERN, 2).alias("aoi_name"),
                         F.regexp_extract("path", KEY_PATTERN, 1).alias("scene_date"),
                         F.regexp_extract("path", KEY_PATTERN, 4).alias("band"), "content") \
        .where(F.col("aoi_name") != "")

    _ship_by_value(decoder)
    columns = SCHEMAS["band_tiles"].fieldNames()

    def cut(batches: Iterator) -> Iterator:
        import pandas as pd
        for pdf in batches:
            rows = []
            for aoi, date, band, content in pdf.itertuples(index=False):
                arr = np.asarray(decoder(bytes(content)), dtype=float)
                h, w = arr.shape
                for r in range(0, h, tile):
                    for c in range(0, w, tile):
                        block = arr[r:r + tile, c:c + tile]
                        rows.append((aoi, date, band, r, c, block.shape[0], block.shape[1], block.ravel().tolist()))
            yield pd.DataFrame(rows, columns=columns)

    return files.mapInPandas(cut, SCHEMAS["band_tiles"])
