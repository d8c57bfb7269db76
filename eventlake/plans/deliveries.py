"""Jobs that validate landing files from senders and export files in the same layout."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.deliveries import (
    audit_files,
    validate_lines,
    missing_hours,
    resent_files,
    build_sender_scorecard,
)
from eventlake.operators.quality import compute_arrival_delays
from eventlake.plans.common import sensor_readings
from eventlake.sources.datasets import read_dataset, read_text_dataset
from eventlake.sources.landing_export import export_hourly_files, summarise_export
from eventlake.sources.synthetic import generate_load_test_readings
from eventlake.storage.scratch import RunFolder
from eventlake.tables.quarantine import quarantine_lines


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid landing file lines and return quarantined lines with their file path, line number and reason."""
    validated_df = validate_lines(read_text_dataset(spark, data_dir, "landing_files"))
    _, quarantine_df = quarantine_lines(
        validated_df, RunFolder(spark, "landing_check") / "lines"
    )
    return quarantine_df.select("file_path", "line_no", "reason", "csv_line")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each landing file for an invalid header, truncation, arrival delay and events outside its hour."""
    return audit_files(read_text_dataset(spark, data_dir, "landing_files")).drop(
        "name_ok"
    )


def landing_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of consecutive hours with missing files for each sender."""
    return missing_hours(read_dataset(spark, data_dir, "landing_files"))


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate files that were resent under a new name and would be ingested twice."""
    return resent_files(read_dataset(spark, data_dir, "landing_files"))


def landing_sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late, malformed, resent and missing deliveries per sender to prioritise follow-up."""
    return build_sender_scorecard(read_text_dataset(spark, data_dir, "landing_files"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays in days per event date, to show when a date's data can be considered complete."""
    return compute_arrival_delays(sensor_readings(spark, data_dir))


def export_hourly_landing_csv(
    spark: SparkSession, data_dir: str, rows_per_file: int | None = None
) -> DataFrame:
    """Export readings as hourly CSV files partitioned by date, and return control totals per hour.

    Each hour is written to a single file unless ``rows_per_file`` splits it across multiple tasks.
    """
    export_path = RunFolder(spark, "export").path
    export_hourly_files(sensor_readings(spark, data_dir), export_path, rows_per_file)
    return summarise_export(spark, export_path)


def synthetic_twin_feed(
    spark: SparkSession, data_dir: str, volume: int = 1, seed: int = 0
) -> DataFrame:
    """Generate load-test data from real row counts per asset and hour, without copying values or descriptions."""
    return generate_load_test_readings(sensor_readings(spark, data_dir), volume, seed)
