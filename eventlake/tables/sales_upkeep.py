"""Batch jobs that publish and update property sales tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlake.operators.sales_cleaning import DELETED, curate_sales, get_latest_changes
from eventlake.schemas import SALE_SCHEMA
from eventlake.tables import catalog
from eventlake.tables.changes import merge
from eventlake.tables.pinned import SnapshotTable


def publish_by_year(sales: DataFrame, name: str, root: str) -> str:
    """Publish the curated sales as table ``name``, partitioned by year, and return its location."""
    return catalog.publish_table(
        curate_sales(sales).hint("rebalance", "sale_year"), name, root, "sale_year"
    )


def apply_changes(table: SnapshotTable, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes in one commit. The latest change for an ID replaces all its existing rows."""

    def exclude_deletes(_: DataFrame, latest_changes: DataFrame) -> DataFrame:
        return latest_changes.filter(col("record_status") != DELETED).select(
            *SALE_SCHEMA.names
        )

    merge(table, get_latest_changes(changes), ["id"], exclude_deletes)
