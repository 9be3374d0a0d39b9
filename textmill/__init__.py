"""Extract text from large collections of PDFs, images, audio and video into a table with Spark."""

import sys

from pyspark import cloudpickle

from textmill.models import Models
from textmill.session import get_session
from textmill.sources.store import DocumentStore, open_store

__all__ = ["DocumentStore", "Models", "get_session", "open_store"]

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
