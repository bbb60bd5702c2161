"""Patch models: the convolutional scorer and the trainable classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewatch.operators import model as md
from tidewatch.operators.raster import cyclic_fill


def test_forward_gives_a_probability_for_any_patch():
    w = md.init_weights(0)
    rng = np.random.default_rng(0)
    for patch in (rng.random((512, 512)), rng.random((37, 50)), np.zeros(10)):
        p = md.forward(w, patch)
        assert 0.0 <= p <= 1.0
    assert sum(int(np.prod(s)) for s in md.LAYER_SHAPES.values()) == 154625


def plain_network(w, values):
    """The network's probability, each layer written out in 64-bit numbers."""
    def convolved(x, name):
        around = np.lib.stride_tricks.sliding_window_view(np.pad(x, ((0, 0), (1, 1), (1, 1))), (3, 3), axis=(1, 2))
        return np.maximum(np.einsum("chwij,ocij->ohw", around, w[name + ".weight"].astype(float), optimize=True)
                          + w[name + ".bias"][:, None, None], 0)

    def pooled(x, size, how):
        return how(x.reshape(len(x), x.shape[1] // size, size, x.shape[2] // size, size), axis=(2, 4))

    x = np.resize(np.array(values, float).reshape(round(len(values) ** 0.5), -1), (1, 512, 512))
    x = pooled(convolved(pooled(convolved(x, "conv1"), 2, np.max), "conv2"), 2, np.max)
    x = pooled(convolved(x, "conv3"), 32, np.mean).ravel()
    x = np.maximum(w["fc1.weight"].astype(float) @ x + w["fc1.bias"], 0)
    return 1 / (1 + np.exp(-(w["fc2.weight"].astype(float) @ x + w["fc2.bias"])[0]))


def test_scores_equal_the_network_written_out(spark):
    w = md.init_weights(1)
    rng = np.random.default_rng(2)
    patches = [[float(x) for x in rng.random(64)] for _ in range(3)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(patches)], "k int, deltas array<double>")
    got = {r.k: r.cnn_score for r in md.score_patches(df, w, ["k"]).collect()}
    for i, p in enumerate(patches):
        assert abs(got[i] - plain_network(w, p)) < 1e-6


def test_trained_classifier_separates_labels_and_reloads(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        n = int(rng.integers(20, 200))
        level = rng.uniform(0.0, 0.3)
        deltas = np.abs(rng.normal(level, 0.02, n))
        rows.append((i, int(deltas.mean() >= 0.15), [float(x) for x in deltas]))
    df = spark.createDataFrame(rows, "k int, label int, d array<double>").withColumn(
        "values", cyclic_fill(F.col("d"), 256))
    model = md.fit_patch_model(df)
    md.save_model(model, str(tmp_path / "m"))
    a = {r.k: r.probability for r in md.score_with_model(model, df, ["k"]).collect()}
    b = {r.k: r.probability for r in md.score_with_model(md.load_model(str(tmp_path / "m")), df, ["k"]).collect()}
    assert a == b
    agree = sum(int((a[k] >= 0.5) == bool(lbl)) for k, lbl, _ in rows)
    assert agree >= 0.95 * len(rows)


def test_every_pixel_of_a_large_patch_counts():
    from tidewatch.operators.model import to_input
    patch = np.zeros((1024, 1024))
    patch[-1, -1] = 4.0
    assert to_input(patch)[-1, -1] == 1.0 and to_input(patch).sum() == 1.0
    assert to_input(np.arange(4.0))[0, :4].tolist() == [0.0, 1.0, 2.0, 3.0]
