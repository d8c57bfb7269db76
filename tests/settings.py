"""Helpers for temporarily overriding Spark session configuration in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from eventlake.session import BROADCAST_BYTES_KEY, GROUP_VALUES_KEY

# Force large-data query plans on small tables: disable broadcasts, treat every group as large, and
# disable shuffle partition coalescing.
LARGE_DATA_CONF = {
    BROADCAST_BYTES_KEY: "0",
    GROUP_VALUES_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
