"""Scoring feature windows with a recurrent network that was trained elsewhere.

The network is a stack of LSTM layers and a last layer that gives one score per class.
Its weights come as a NumPy ``.npz`` file: ``W0``, ``U0`` and ``b0`` for the first layer (input
weights, recurrent weights and biases, each with the rows of the input, forget, candidate and
output gates in turn), ``W1`` and so on for the others, then ``V`` and ``e`` for the scores.
Layer count, widths and window length follow from the file and the windows.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

BATCH_WINDOWS = 4096
_RESULT = StructType([StructField("predicted", IntegerType()), StructField("score", DoubleType())])


@dataclass(frozen=True)
class Network:
    """LSTM layers as (W, U, b), and the scoring layer (V, e)."""

    layers: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]
    scores: tuple[np.ndarray, np.ndarray]

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """Class scores of windows given as (window, row, feature)."""
        states = [(np.zeros((len(windows), u.shape[1])),) * 2 for _, u, _ in self.layers]
        for x in windows.transpose(1, 0, 2):
            for i, (w, u, b) in enumerate(self.layers):
                h, c = states[i]
                gate_in, forget, candidate, gate_out = np.split(x @ w.T + h @ u.T + b, 4, axis=1)
                c = _logistic(forget) * c + _logistic(gate_in) * np.tanh(candidate)
                x = _logistic(gate_out) * np.tanh(c)
                states[i] = x, c
        v, e = self.scores
        return x @ v.T + e


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read_network(content: bytes) -> Network:
    """Read weights and check that their shapes fit together."""
    with np.load(io.BytesIO(content), allow_pickle=False) as file:
        a = {name: file[name].astype(np.float64) for name in file.files}
    layers, i = [], 0
    while f"W{i}" in a:
        layers.append((a[f"W{i}"], a[f"U{i}"], a[f"b{i}"]))
        i += 1
    if not layers or not {"V", "e"} <= a.keys():
        raise ValueError("The weights file needs W0, U0, b0, V and e")
    width = layers[0][0].shape[1]
    for i, (w, u, b) in enumerate(layers):
        hidden = u.shape[1]
        if w.shape != (4 * hidden, width) or u.shape[0] != 4 * hidden or b.shape != (4 * hidden,):
            raise ValueError(f"Layer {i} has weights of shapes {w.shape}, {u.shape} and {b.shape}")
        width = hidden
    if a["V"].shape[1] != width or a["e"].shape != a["V"].shape[:1]:
        raise ValueError(f"The scoring layer has weights of shapes {a['V'].shape} and {a['e'].shape}")
    return Network(tuple(layers), (a["V"], a["e"]))


def read_weights(spark: SparkSession, path: str) -> bytes:
    """Content of a weights file, from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first().content)


def score_windows(windows: DataFrame, content: bytes, length: int, codes: list[int]) -> DataFrame:
    """Add ``predicted``, the code with the largest score, and ``score``, that score, to windows with ``x``.

    Workers read the weights once each.  ``codes`` gives the rig state of each class.
    """
    network = read_network(content)
    features = network.layers[0][0].shape[1]
    if len(codes) != len(network.scores[1]):
        raise ValueError(f"The network scores {len(network.scores[1])} classes, not {len(codes)}")

    def load():
        own = read_network(content)

        def score(x: np.ndarray) -> dict[str, np.ndarray]:
            scores = own(x)
            return {"predicted": np.array(codes, np.int32)[scores.argmax(axis=1)], "score": scores.max(axis=1)}

        return score

    run = predict_batch_udf(load, return_type=_RESULT, batch_size=BATCH_WINDOWS, input_tensor_shapes=[[length, features]])
    return windows.withColumn("_result", run(F.flatten("x"))).select("*", "_result.*").drop("_result")
