"""Property market reporting and modelling jobs on ``property_sales``."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.models.price_index import repeat_sales_index
from eventlake.models.prices import value_recent_sales
from eventlake.models.property_types import predict_types
from eventlake.operators import sales_reports
from eventlake.operators.sales_revisions import compute_release_revisions
from eventlake.sources.datasets import read_dataset

# Default start of the holdout period. Models are trained on earlier years.
HELD_OUT_FROM_YEAR = 2023


def property_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales volume and median price per county, with a year-over-year comparison."""
    return sales_reports.monthly_medians(_sales(spark, data_dir))


def property_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales count, value and property mix by town, district and county, with a grand total."""
    return sales_reports.area_rollup(_sales(spark, data_dir))


def property_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five sales by price for each county and year."""
    return sales_reports.top_sales(_sales(spark, data_dir))


def property_repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the holding period and price change for each repeat sale."""
    return sales_reports.pair_repeat_sales(_sales(spark, data_dir))


def property_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale price with the trailing one-year average for the same property type and town."""
    return sales_reports.compare_to_recent_sales(_sales(spark, data_dir))


def property_release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each monthly release of change records revised yearly sales volume and median price per county."""
    return compute_release_revisions(
        _sales(spark, data_dir), read_dataset(spark, data_dir, "property_changes")
    )


def property_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly repeat-sales price index, which controls for changes in the mix of properties sold."""
    return repeat_sales_index(_sales(spark, data_dir))


def property_price_model(
    spark: SparkSession, data_dir: str, from_year: int = HELD_OUT_FROM_YEAR
) -> DataFrame:
    """Train a model on location, property type and date, and predict prices for sales from ``from_year`` onwards."""
    return value_recent_sales(_sales(spark, data_dir), from_year)


def property_type_classifier(
    spark: SparkSession, data_dir: str, from_year: int = HELD_OUT_FROM_YEAR
) -> DataFrame:
    """Predict the property type for unlabelled sales and for all sales from ``from_year`` onwards."""
    return predict_types(_sales(spark, data_dir), from_year)


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "property_sales")
