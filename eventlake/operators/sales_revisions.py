"""Revisions to property sales statistics caused by each monthly release of change records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    year,
    zeroifnull,
)

from eventlake.functions.clock import timestamp_to_utc_date
from eventlake.operators.sales_cleaning import (
    DELETED,
    deduplicate_sales,
    filter_valid_sales,
    filter_valid_changes,
)
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.skew.median import weighted_medians
from eventlake.storage.scratch import materialize

_MARKET_KEY = ["county", "sale_year"]


def compute_release_revisions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the sale count and median price before and after each release, per county and sale year.

    To avoid copying the register per release, each version of a sale gets the range of snapshots in which it is valid
    (snapshot 0 is the original register). Rows are pre-aggregated by price before the ranges are exploded.
    """
    changes = filter_valid_changes(changes).withColumn(
        "release_month", trunc(timestamp_to_utc_date(col("published_at")), "month")
    )
    release_months = sorted(
        month
        for (month,) in changes.select(unix_date("release_month")).distinct().collect()
    )
    releases = lit(release_months).cast("array<int>")
    num_releases = len(release_months)
    valid_from = array_position(releases, unix_date("release_month")).alias("since")
    latest_change = F.max(
        struct(
            "published_at",
            "change_id",
            "record_status",
            "county",
            "transaction_date",
            "price_paid",
        )
    )
    release_changes = materialize(
        changes.groupBy("id", valid_from)
        .agg(latest_change.alias("last"))
        .select("id", "since", "last.*")
    )

    sale_columns = ["county", year("sale_day").alias("sale_year"), "price_paid"]
    first_change_lookup = SkewAwareLookup(
        release_changes.groupBy("id").agg(F.min("since").alias("replaced")), ["id"]
    )
    original_versions = first_change_lookup.join(
        deduplicate_sales(sales, "id", *sale_columns, lit(0).alias("since")), "left"
    ).drop("id")
    release_changes = release_changes.withColumn(
        "replaced", lead("since").over(Window.partitionBy("id").orderBy("since"))
    )
    revised_versions = filter_valid_sales(
        release_changes.filter(col("record_status") != DELETED)
    ).select(*sale_columns, "since", "replaced")
    snapshot_price_counts = (
        original_versions.unionByName(revised_versions)
        .groupBy(
            *_MARKET_KEY,
            "price_paid",
            "since",
            coalesce(col("replaced") - 1, lit(num_releases)).alias("until")
        )
        .count()
        .withColumn("edition", explode(sequence("since", "until")))
    )

    is_after_release = col("release") == col("edition")
    return (
        weighted_medians(
            snapshot_price_counts, [*_MARKET_KEY, "edition"], "price_paid", "count"
        )
        .withColumn("release", explode(array("edition", col("edition") + 1)))
        .filter(col("release").between(1, num_releases))
        .groupBy(
            date_from_unix_date(releases[(col("release") - 1).cast("int")]).alias(
                "release_month"
            ),
            *_MARKET_KEY
        )
        .agg(
            zeroifnull(F.max(when(is_after_release, col("value_count")))).alias(
                "sale_count"
            ),
            F.max(when(is_after_release, col("median"))).alias("median_price"),
            zeroifnull(F.max(when(~is_after_release, col("value_count")))).alias(
                "previous_count"
            ),
            F.max(when(~is_after_release, col("median"))).alias("previous_median"),
        )
    )
