"""Broadcast bounded-size models to executors that do not have this library installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class PickleByValue:
    """Wrapper that serializes a model with cloudpickle and unpickles as the model itself.

    Broadcasts use standard pickle, which serializes classes by reference only.
    """

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    return spark.sparkContext.broadcast(PickleByValue(model))
