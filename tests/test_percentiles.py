from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewatch.functions.percentiles import percentiles

RNG = np.random.default_rng(4)
GROUPS = {
    "spread": RNG.normal(0, 1, 3000), "outliers": np.concatenate([RNG.random(2000), [1e300, -1e300, 5e-324, 1e18]]),
    "repeated": RNG.integers(-3, 3, 2500).astype(float), "one": np.array([7.5]), "close": 1 + RNG.integers(0, 999, 900) * 2.0**-52,
}


def test_percentiles_equal_a_full_sort(spark):
    rows = [(k, float(v)) for k, values in GROUPS.items() for v in values]
    counts = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").agg(F.count("*").alias("n"))
    shares = {"a": 0.0, "b": 0.02, "c": 0.5, "d": 0.98, "e": 1.0}
    for most in (16, 65536):  # many steps, and none
        found = {r.k: r for r in percentiles(counts, ["k"], shares, most).collect()}
        assert set(found) == set(GROUPS)
        for k, values in GROUPS.items():
            for name, share in shares.items():
                assert np.isclose(found[k][name], np.percentile(values, 100 * share), rtol=1e-12, atol=0)
                assert found[k][f"{name}_value"] == np.sort(values)[int(np.floor(share * (len(values) - 1)))]


def test_no_rows(spark):
    assert percentiles(spark.createDataFrame([], "k string, v double, n long"), ["k"], {"a": 0.5}).collect() == []
