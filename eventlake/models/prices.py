"""Hedonic property price model: log price is the sum of year, property type and location effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    least,
    lit,
    log,
    stddev_pop,
    year,
    zeroifnull,
)

from eventlake.functions.sales import normalise_name
from eventlake.operators.sales_cleaning import deduplicate_sales
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize, materialize_as_parquet

# Pseudo-count added to each category. It shrinks the effects of rare categories towards zero.
PRIOR_SALES = 1.0

# Exclude log prices more than this many standard deviations from the mean, such as nominal sales priced at 1.
MAX_DEVIATIONS = 3.0

# Required input columns, in addition to the property attribute columns passed as ``kind``.
PRICE_COLUMNS = ("price_paid", "sale_day", "county", "town_city")


class PriceModel:
    """Additive model of year, ``kind`` column, county and town effects, fitted in two passes over ``sales_df``.

    Each effect is fitted to the residuals of the previous ones, so a town effect adjusts its county effect and unseen
    categories fall back to coarser ones. Effects are stored as lookup tables, so they scale to any number of towns.
    """

    def __init__(self, sales_df: DataFrame, kind: Sequence[str]) -> None:
        factors = [["_year"], list(kind), ["_county"], ["_county", "_town"]]
        log_price = log("price_paid")
        mean, stddev, self._last_year = sales_df.agg(
            avg(log_price), stddev_pop(log_price), F.max(year("sale_day"))
        ).first()
        self._mean = mean or 0.0

        residual = log_price - self._mean
        residuals_df = materialize(
            self._with_factors(
                sales_df.filter(F.abs(residual) <= MAX_DEVIATIONS * (stddev or 0.0))
            )
            .groupBy("_year", *kind, "_county", "_town")
            .agg(count("*").alias("_sales"), F.sum(residual).alias("_unexplained"))
        )
        effect = F.sum("_unexplained") / (F.sum("_sales") + PRIOR_SALES)
        updated_residual = col("_unexplained") - col("_sales") * col("_effect")
        self._effects: list[SkewAwareLookup] = []
        for factor in factors:
            self._effects.append(
                SkewAwareLookup(
                    residuals_df.groupBy(*factor).agg(effect.alias("_effect")), factor
                )
            )
            residuals_df = (
                self._effects[-1]
                .join(residuals_df)
                .withColumn("_unexplained", updated_residual)
                .drop("_effect")
            )

    def predict(self, sales_df: DataFrame) -> DataFrame:
        """Add ``predicted_price``. Sales after the training period use the last training year's effect."""
        predictions_df = self._with_factors(sales_df).withColumn(
            "_log_price", lit(self._mean)
        )
        for lookup in self._effects:
            log_price = col("_log_price") + zeroifnull("_effect")
            predictions_df = (
                lookup.join(predictions_df, "left")
                .withColumn("_log_price", log_price)
                .drop("_effect")
            )
        return predictions_df.select(
            *sales_df.columns, exp("_log_price").alias("predicted_price")
        )

    def _with_factors(self, sales_df: DataFrame) -> DataFrame:
        return sales_df.withColumns(
            {
                "_year": least(year("sale_day"), lit(self._last_year)),
                "_county": normalise_name(col("county")),
                "_town": normalise_name(col("town_city")),
            }
        )


def value_recent_sales(sales_df: DataFrame, from_year: int) -> DataFrame:
    """Train on sales before ``from_year`` and return predicted and actual prices for the remaining sales."""
    property_cols = ["property_type", "new_build"]
    is_recent = year("sale_day") >= from_year
    model = PriceModel(
        materialize_as_parquet(
            deduplicate_sales(sales_df, *PRICE_COLUMNS, *property_cols).filter(
                ~is_recent
            )
        ),
        property_cols,
    )
    recent_df = deduplicate_sales(
        sales_df, "id", "transaction_date", *PRICE_COLUMNS, *property_cols
    ).filter(is_recent)
    return model.predict(recent_df).select(
        "id", "transaction_date", "price_paid", "predicted_price"
    )
