"""Queries that run each streaming job against a data directory and write to a new database."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiretally.schema import (
    TIME_KEYS,
    DOMAIN,
    DOWNLINK,
    GATEWAY,
    CONTENT_TYPE_HEADER,
    SUBSCRIBER,
    UPLINK,
)
from wiretally.sources.datasets import load
from wiretally.streaming import alerts, reports, retries, visits
from wiretally.streaming.stream import Stream, StreamingJob
from wiretally.workspace import create_database, allocate_folder
