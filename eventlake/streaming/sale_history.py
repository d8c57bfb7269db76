"""Build the version history (SCD Type 2) of sales from a stream of changes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.operators.sales_cleaning import DELETED, filter_valid_changes
from eventlake.skew.running import min_after, sum_before, with_running_aggregates
from eventlake.streaming.runner import StreamConfig, stream_to_tables
from eventlake.tables.changes import merge
from eventlake.tables.pinned import CommitMetadata, SnapshotTable

_HISTORY_SCHEMA = (
    "change_id bigint, id string, version_no int, record_status string, price_paid int, "
    "valid_from timestamp_ltz, valid_to timestamp_ltz, is_current boolean, bucket int"
)

# Commit metadata key for the number of buckets that sale IDs are hashed into.
_BUCKETS = "buckets"


def keep_sale_history(
    changes: DataFrame, location: str, run: StreamConfig, buckets: int = 256
) -> StreamingQuery:
    """Maintain one row per change, versioned within its sale and valid until the sale's next change.

    Each batch renumbers the affected sales so that late changes are ordered correctly, reading only those sales'
    buckets. ``buckets`` applies only to a new table and should be well above the number of changes per batch.
    """
    table = SnapshotTable.create(
        changes.sparkSession, location, StructType.fromDDL(_HISTORY_SCHEMA), ["bucket"]
    )
    buckets = table.marks.get(_BUCKETS, buckets)
    bucket_col = pmod(F.hash("id"), lit(buckets)).alias("bucket")
    versions = filter_valid_changes(changes).select(
        "change_id",
        "id",
        "record_status",
        "price_paid",
        col("published_at").alias("valid_from"),
        bucket_col,
    )

    def write_batch(
        table: SnapshotTable, batch_df: DataFrame, marks: CommitMetadata
    ) -> None:
        merge(table, batch_df, ["id"], _renumber_versions, {**marks, _BUCKETS: buckets})

    return stream_to_tables(versions, run, {table: write_batch})


def _renumber_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    versions = with_running_aggregates(
        stored.select(*new.columns).unionByName(new).distinct(),
        ["id"],
        ["valid_from", "change_id"],
        earlier=sum_before(lit(1)),
        valid_to=min_after(col("valid_from")),
    )
    is_current = col("valid_to").isNull() & (col("record_status") != DELETED)
    numbered_df = versions.withColumns(
        {"version_no": (col("earlier") + 1).cast("int"), "is_current": is_current}
    )
    return numbered_df.drop("earlier")
