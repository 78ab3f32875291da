"""Broadcast a model of bounded size so that each executor receives it once."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast ``model`` and return a function that loads it inside a task.

    Unlike a plain broadcast, this uses cloudpickle so that the model's class is shipped with it.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(broadcast.value)
