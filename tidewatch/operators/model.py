"""Patch models: a trainable classifier and a convolutional scorer.

``train_patch_model`` fits an MLlib logistic regression on pooled features of
each patch's values (mean and max of finite values, their spread, and the
fraction of non-finite values), stores it, and scores with the stored model.

``score_patches`` runs a small convolutional network over each patch with
NumPy inside ``mapInPandas``.  The weights are supplied as a dict of arrays
(a state dict); their size is fixed by the architecture (154,625 numbers), so
shipping them with every task is safe at any data size.

Network: 3x3 convolutions 1 -> 16 -> 32 -> 64 (padding 1, ReLU, 2x2 max-pool
after the first two), average-pool to 4x4, dense 1024 -> 128 (ReLU) -> 1,
sigmoid.  Input is the patch filled cyclically to 512 x 512.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INPUT_SIDE = 512
LAYER_SHAPES = {
    "conv1.weight": (16, 1, 3, 3), "conv1.bias": (16,),
    "conv2.weight": (32, 16, 3, 3), "conv2.bias": (32,),
    "conv3.weight": (64, 32, 3, 3), "conv3.bias": (64,),
    "fc1.weight": (128, 1024), "fc1.bias": (128,),
    "fc2.weight": (1, 128), "fc2.bias": (1,),
}


# ---------------------------------------------------------------------------
# Features and the trainable classifier
# ---------------------------------------------------------------------------

def with_patch_features(df: DataFrame, values_col: str = "values") -> DataFrame:
    """Adds pooled features of a patch's values as native array expressions."""
    fin = F.filter(F.col(values_col), lambda x: ~F.isnan(x))
    n = F.size(fin)
    mean = F.when(n > 0, F.aggregate(fin, F.lit(0.0), lambda a, x: a + x.cast("double")) / n).otherwise(0.0)
    sq = F.when(n > 0, F.aggregate(fin, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")) / n) \
        .otherwise(0.0)
    return (df.withColumn("f_mean", mean)
            .withColumn("f_max", F.coalesce(F.array_max(fin).cast("double"), F.lit(0.0)))
            .withColumn("f_std", F.sqrt(F.greatest(F.lit(0.0), sq - F.col("f_mean") * F.col("f_mean"))))
            .withColumn("f_nan", 1.0 - n / F.size(F.col(values_col))))


FEATURES = ["f_mean", "f_max", "f_std", "f_nan"]


def fit_patch_model(dataset: DataFrame, max_iter: int = 100):
    """Fit a pipeline (feature assembly + logistic regression) on ``label``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    feats = with_patch_features(dataset)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                                               regParam=0.0, standardization=True)])
    return pipe.fit(feats.withColumn("label", F.col("label").cast("double")))


def score_with_model(model, dataset: DataFrame, keys: list[str]) -> DataFrame:
    """Probability of label 1 for every patch, from a fitted or loaded model."""
    from pyspark.ml.functions import vector_to_array
    out = model.transform(with_patch_features(dataset))
    return out.select(*keys, vector_to_array("probability")[1].alias("probability"))


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str):
    from pyspark.ml import PipelineModel
    return PipelineModel.load(path)


# ---------------------------------------------------------------------------
# Convolutional scorer (NumPy forward pass on executors)
# ---------------------------------------------------------------------------

def init_weights(seed: int = 0) -> dict[str, np.ndarray]:
    """Untrained weights (He-normal, zero bias) for the scorer's layout."""
    rng = np.random.default_rng(seed)
    w = {}
    for name, shape in LAYER_SHAPES.items():
        if name.endswith("bias"):
            w[name] = np.zeros(shape, dtype=np.float32)
        else:
            fan_in = int(np.prod(shape[1:]))
            w[name] = (rng.standard_normal(shape) * np.sqrt(2.0 / fan_in)).astype(np.float32)
    return w


def check_weights(weights: dict[str, np.ndarray]) -> None:
    for name, shape in LAYER_SHAPES.items():
        if name not in weights or tuple(np.shape(weights[name])) != shape:
            raise ValueError(f"weight {name} must have shape {shape}")


def _conv3x3(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    c, h, wd = x.shape
    p = np.pad(x, ((0, 0), (1, 1), (1, 1)))
    cols = np.lib.stride_tricks.sliding_window_view(p, (3, 3), axis=(1, 2))  # c, h, w, 3, 3
    cols = cols.transpose(1, 2, 0, 3, 4).reshape(h * wd, c * 9)
    out = cols @ w.reshape(w.shape[0], -1).T + b
    return out.T.reshape(w.shape[0], h, wd)


def _maxpool2(x: np.ndarray) -> np.ndarray:
    c, h, w = x.shape
    return x[:, : h // 2 * 2, : w // 2 * 2].reshape(c, h // 2, 2, w // 2, 2).max(axis=(2, 4))


def _avgpool_to(x: np.ndarray, side: int) -> np.ndarray:
    c, h, w = x.shape
    rows = [(int(np.floor(i * h / side)), int(np.ceil((i + 1) * h / side))) for i in range(side)]
    cols = [(int(np.floor(j * w / side)), int(np.ceil((j + 1) * w / side))) for j in range(side)]
    out = np.empty((c, side, side), dtype=x.dtype)
    for i, (r0, r1) in enumerate(rows):
        for j, (c0, c1) in enumerate(cols):
            out[:, i, j] = x[:, r0:r1, c0:c1].mean(axis=(1, 2))
    return out


def relu(a: np.ndarray) -> np.ndarray:
    return np.maximum(a, 0.0)


def to_input(patch: np.ndarray) -> np.ndarray:
    """The patch as 512 x 512 values: means of neighbours where it is larger, repeated cyclically where smaller."""
    x = np.asarray(patch, dtype=np.float32)
    side = int(round(x.size ** 0.5))
    if x.ndim == 1 and side * side == x.size:
        x = x.reshape(side, side)
    for axis in range(x.ndim if x.ndim == 2 else 0):
        if (n := x.shape[axis]) > INPUT_SIDE:
            starts = np.arange(INPUT_SIDE) * n // INPUT_SIDE
            counts = np.diff(np.append(starts, n)).astype(np.float32)
            x = np.add.reduceat(x, starts, axis=axis) / (counts[:, None] if axis == 0 else counts)
    return np.resize(x, (INPUT_SIDE, INPUT_SIDE))


def forward(weights: dict[str, np.ndarray], patch: np.ndarray) -> float:
    """Probability for one patch."""
    x = to_input(patch)[None]
    x = _maxpool2(relu(_conv3x3(x, weights["conv1.weight"], weights["conv1.bias"])))
    x = _maxpool2(relu(_conv3x3(x, weights["conv2.weight"], weights["conv2.bias"])))
    x = relu(_conv3x3(x, weights["conv3.weight"], weights["conv3.bias"]))
    x = _avgpool_to(x, 4).reshape(-1)
    h = relu(weights["fc1.weight"] @ x + weights["fc1.bias"])
    z = float((weights["fc2.weight"] @ h + weights["fc2.bias"])[0])
    return float(1.0 / (1.0 + np.exp(-z))) if z >= 0 else float(np.exp(z) / (1.0 + np.exp(z)))


def _ship_by_value() -> None:
    """Send this module's functions to executors by value, so the workers need
    no installed copy of the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def score_patches(patches: DataFrame, weights: dict[str, np.ndarray], keys: list[str],
                  values_col: str = "deltas") -> DataFrame:
    """``cnn_score`` for every patch row, computed on the executors.

    Rows carry their own values, so the work is spread over however many
    partitions the patches occupy; no patch is ever gathered with others.
    """
    check_weights(weights)
    _ship_by_value()
    # The weights travel with the task closure: a fixed 154,625 numbers (about
    # 600 kB), whatever the data size.
    fixed = {k: np.asarray(v, dtype=np.float32) for k, v in weights.items()}
    schema = T.StructType([f for f in patches.select(*keys).schema.fields]
                          + [T.StructField("cnn_score", T.DoubleType())])

    def run(batches: Iterator) -> Iterator:
        import pandas as pd
        w = fixed
        for pdf in batches:
            scores = [forward(w, np.asarray(v, dtype=np.float32)) for v in pdf[values_col]]
            out = pdf[keys].reset_index(drop=True)
            out["cnn_score"] = pd.Series(scores, dtype="float64")
            yield out

    return patches.select(*keys, values_col).mapInPandas(run, schema)
