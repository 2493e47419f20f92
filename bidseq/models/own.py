"""Scoring sequences with a model that the caller brings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidseq.functions.arrays import flatten_steps
from bidseq.schema import DEFAULT_MAX_LEN, FEATURES

#: One score per sequence of an array shaped (sequences, steps, features).
Model = Callable[[np.ndarray], np.ndarray]


def score_sequences(
    sequences: DataFrame, load_model: Callable[[], Model], batch_size: int = 32, max_len: int = DEFAULT_MAX_LEN
) -> DataFrame:
    """Add ``prediction``, the model's score of each ``seq`` in batches of at most ``batch_size``.

    ``load_model`` runs once per Python worker, so a model may be read from a file
    there instead of being sent along. A model that returns another number of
    scores than it was given sequences fails the job.
    """

    def make() -> Callable[[np.ndarray], np.ndarray]:
        model = load_model()

        def predict(batch: np.ndarray) -> np.ndarray:
            scores = np.asarray(model(batch), np.float64)
            if scores.shape != (len(batch),):
                raise ValueError(f"the model returned scores of shape {scores.shape} for {len(batch)} sequences")
            return scores

        return predict

    shape = [[max_len, len(FEATURES)]]
    score = predict_batch_udf(make, return_type=T.DoubleType(), batch_size=batch_size, input_tensor_shapes=shape)
    return sequences.withColumn("prediction", score(flatten_steps(F.col("seq"))))
