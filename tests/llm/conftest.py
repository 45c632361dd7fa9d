"""The shared Spark session for the corpus tests."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from fixtures import spark

__all__ = ["spark"]
