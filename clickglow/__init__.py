"""Recency-weighted product recommendations from clickstreams, as Spark batch and streaming jobs."""

import sys

from pyspark import cloudpickle

from clickglow.settings import Scoring, Serving

__all__ = ["Scoring", "Serving"]
__version__ = "0.1.0"

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
