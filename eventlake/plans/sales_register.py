"""Jobs that load, validate, publish and update the property sales register."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.sales_cleaning import (
    validate_download,
    profile_columns,
    find_duplicate_registrations,
    find_street_variants,
)
from eventlake.plans.common import create_run_database
from eventlake.schemas import SALE_SCHEMA
from eventlake.sources.datasets import read_dataset, read_text_dataset
from eventlake.sources.sales_download import read_sales_download, write_download_files
from eventlake.storage.scratch import RunFolder
from eventlake.tables import catalog
from eventlake.tables.changes import append
from eventlake.tables.pinned import SnapshotTable
from eventlake.tables.quarantine import quarantine_lines
from eventlake.tables.sales_upkeep import apply_changes, publish_by_year


def property_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headerless sales CSV with an explicit schema, without dropping malformed rows."""
    download_path = RunFolder(spark, "download") / "sales"
    write_download_files(
        read_dataset(spark, data_dir, "property_csv_lines"), download_path
    )
    return read_sales_download(spark, download_path)


def property_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid CSV lines and return quarantined lines that a permissive load would null out or double-count."""
    validated_df = validate_download(
        read_text_dataset(spark, data_dir, "property_csv_lines")
    )
    _, quarantine_df = quarantine_lines(
        validated_df, RunFolder(spark, "download_check") / "lines"
    )
    return quarantine_df.select("line_no", "reason", "field_count", "csv_line")


def property_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column's null count, distinct count and most frequent value."""
    return profile_columns(read_dataset(spark, data_dir, "property_sales"))


def property_publish_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned, deduplicated sales partitioned by year, and read back the main columns."""
    run_folder = RunFolder(spark, "published")
    table_name = f"{create_run_database(spark, run_folder)}.sales"
    publish_by_year(
        read_dataset(spark, data_dir, "property_sales"),
        table_name,
        run_folder / "sales",
    )
    return catalog.read_table(spark, table_name).select(
        "id",
        "sale_year",
        "transaction_date",
        "price_paid",
        "postcode",
        "postcode_district",
        "town_city",
    )


def property_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales table and apply the monthly inserts, updates and deletes in a single merge."""
    table = SnapshotTable.create(spark, RunFolder(spark, "register").path, SALE_SCHEMA)
    append(table, read_dataset(spark, data_dir, "property_sales"))
    apply_changes(table, read_dataset(spark, data_dir, "property_changes"))
    return table.read()


def property_double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales registered under different IDs."""
    return find_duplicate_registrations(read_dataset(spark, data_dir, "property_sales"))


def property_street_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled and abbreviated street names within each postcode, and suggest the canonical spelling."""
    return find_street_variants(read_dataset(spark, data_dir, "property_sales"))
