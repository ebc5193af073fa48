"""Spark jobs that compute ad views, clicks and distinct users from hourly files and Kafka."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
