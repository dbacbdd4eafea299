"""Broadcast a model of bounded size to each executor once."""

import pickle
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class SelfContainedBroadcast:
    """A broadcast value that, unlike a plain broadcast, includes its classes so executors need not import them."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> Any:
        """Deserialize a fresh copy of the value for the calling task."""
        return pickle.loads(self._pickled.value)

    def release(self) -> None:
        self._pickled.destroy()
