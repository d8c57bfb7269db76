"""Market reports from the register of property sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    grouping_id,
    lag,
    lit,
    pmod,
    row_number,
    trunc,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from eventlake.operators.sales_cleaning import (
    ADDRESS_COLUMNS,
    filter_sales_with_address,
    deduplicate_sales,
    filter_valid_sales,
)
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.median import exact_medians
from eventlake.storage.scratch import materialize_as_parquet

HOME_TYPES = {"D": "detached", "S": "semi_detached", "T": "terraced", "F": "flats"}

_BUCKETS_PER_RANK = 4


def monthly_medians(sales: DataFrame) -> DataFrame:
    """Compute the sale count, exact median price and year-over-year median ratio per county and month."""
    keys = ["county", "sale_month"]
    month = trunc("sale_day", "month").alias("sale_month")
    # Counting before deduplication overestimates group sizes, which is safe and avoids a second shuffle.
    group_sizes = (
        filter_valid_sales(sales)
        .groupBy("county", month)
        .agg(count("*").alias("value_count"))
    )
    medians = exact_medians(
        deduplicate_sales(sales, "county", month, "price_paid"),
        keys,
        "price_paid",
        group_sizes,
    )
    month_index = year("sale_month") * 12 + F.month("sale_month")
    prior_year_window = (
        Window.partitionBy("county").orderBy(month_index).rangeBetween(-12, -12)
    )
    return medians.select(
        *keys,
        col("value_count").alias("sale_count"),
        col("median").alias("median_price"),
        F.max("median").over(prior_year_window).alias("prior_median"),
    ).withColumn("yearly_ratio", col("median_price") / col("prior_median"))


def area_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sale counts, prices and property mix at the 'town', 'district', 'county' and 'all' grains."""
    area_columns = ["county", "district", "town_city"]
    property_type = col("property_type")
    category_conditions = {
        **{name: property_type == code for code, name in HOME_TYPES.items()},
        "other_types": property_type.isNull() | ~property_type.isin(*HOME_TYPES),
        "new_builds": col("new_build") == "Y",
        "leaseholds": col("estate_type") == "L",
    }
    town_totals = (
        deduplicate_sales(
            sales,
            *area_columns,
            property_type,
            "new_build",
            "estate_type",
            "price_paid",
        )
        .groupBy(*area_columns)
        .agg(
            count("*").alias("sales"),
            F.sum("price_paid").alias("paid"),
            *(
                count_if(condition).alias(name)
                for name, condition in category_conditions.items()
            ),
        )
    )
    totals = town_totals.rollup(*area_columns).agg(
        lit(["town", "district", "county", "all"])[bit_count(grouping_id())].alias(
            "grain"
        ),
        F.sum("sales").alias("sale_count"),
        F.sum("paid").alias("total_paid"),
        (F.sum("paid") / F.sum("sales")).alias("avg_price"),
        *(F.sum(name).alias(name) for name in category_conditions),
    )
    return totals.select(
        "grain",
        *area_columns,
        "sale_count",
        "total_paid",
        "avg_price",
        *category_conditions,
    )


def top_sales(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` sales by price per county and year. Each id is ranked once, at its highest price.

    Ids are first hashed into a few buckets. No id spans buckets, so the Nth-highest bucket maximum is a lower
    bound on the top N prices. Only the few sales at or above that threshold are shuffled.
    """
    market_keys = ["county", "sale_year"]
    price = col("price_paid")
    candidates = filter_valid_sales(sales.dropna(subset=["id", "county"])).withColumn(
        "sale_year", year("sale_day")
    )

    def select_top_n(df: DataFrame, key_column: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*market_keys).orderBy(price.desc(), key_column)
        )
        max_prices = df.groupBy(*market_keys, key_column).agg(
            F.max(price).alias("price_paid")
        )
        return max_prices.select(
            *market_keys, rank.alias("place"), key_column, price
        ).filter(col("place") <= top_n)

    top_buckets = select_top_n(
        candidates.withColumn(
            "lot", pmod(F.hash("id"), lit(_BUCKETS_PER_RANK * top_n))
        ),
        "lot",
    )
    price_thresholds = SkewAwareLookup(
        top_buckets.filter(col("place") == top_n).select(
            *market_keys, price.alias("floor")
        ),
        market_keys,
    )
    return select_top_n(
        price_thresholds.join(candidates, "left").filter(price >= zeroifnull("floor")),
        "id",
    )


def pair_repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale with the previous one at the same address, keeping only the highest price per address and day."""
    address_window = Window.partitionBy(*ADDRESS_COLUMNS).orderBy("sale_day")
    return (
        filter_sales_with_address(filter_valid_sales(sales))
        .groupBy(*ADDRESS_COLUMNS, "sale_day")
        .agg(F.max("price_paid").alias("price_paid"))
        .withColumn("previous_day", lag("sale_day").over(address_window))
        .withColumn("previous_price", lag("price_paid").over(address_window))
        .filter(col("previous_day").isNotNull())
        .withColumn("days_held", datediff("sale_day", "previous_day"))
        .withColumn("price_ratio", col("price_paid") / col("previous_price"))
    )


def compare_to_recent_sales(sales: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compare each sale's price with the average for its type and town in the ``lookback_days`` before the sale day.

    To avoid a self-join, the average is derived from differences of running totals over one row per market and day.
    """
    market_keys = ["county", "town_city", "property_type"]
    sale_columns = ["id", "transaction_date", "price_paid"]
    deduplicated = materialize_as_parquet(
        deduplicate_sales(
            sales.dropna(subset=market_keys), *sale_columns, *market_keys, "sale_day"
        )
    )
    market_window = Window.partitionBy(*market_keys).orderBy(unix_date("sale_day"))

    def trailing_sum(column: str) -> Column:
        sum_before_lookback = F.sum(column).over(
            market_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
        )
        return (
            F.sum(column).over(market_window)
            - col(column)
            - coalesce(sum_before_lookback, lit(0))
        )

    daily_comparables = (
        deduplicated.groupBy(*market_keys, "sale_day")
        .agg(count("*").alias("sales"), F.sum("price_paid").alias("paid"))
        .select(
            *market_keys,
            "sale_day",
            trailing_sum("sales").alias("comparable_count"),
            try_divide(trailing_sum("paid"), trailing_sum("sales")).alias(
                "comparable_avg"
            ),
        )
    )
    price_ratio = (col("price_paid") / col("comparable_avg")).alias("price_ratio")
    joined = SkewAwareLookup(daily_comparables, [*market_keys, "sale_day"]).join(
        deduplicated
    )
    return joined.select(
        *sale_columns, "comparable_count", "comparable_avg", price_ratio
    )
