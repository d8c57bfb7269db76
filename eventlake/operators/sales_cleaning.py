"""Validation, normalisation and deduplication of property sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    length,
    levenshtein,
    lit,
    size,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from eventlake.functions.clock import timestamp_to_utc_date
from eventlake.functions.csv_text import fields_to_columns, has_content, split_fields
from eventlake.functions.sales import (
    compact_postcode,
    standard_postcode,
    normalise_name,
)
from eventlake.schemas import SALE_SCHEMA
from eventlake.skew.edit_distance import find_best_fuzzy_matches
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.sources.sales_download import cast_sales_columns
from eventlake.storage.scratch import materialize_as_parquet

ADDRESS_COLUMNS = ("postcode", "paon", "saon", "street")

# Valid record_status values for a change record.
ADDED, CHANGED, DELETED = "A", "C", "D"

_FINGERPRINT_COLUMNS = ("_first_half", "_second_half")


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive price and a non-null date, and add the UTC ``sale_day``."""
    valid_sales = sales.filter(
        (col("price_paid") > 0) & col("transaction_date").isNotNull()
    )
    return valid_sales.withColumn(
        "sale_day", timestamp_to_utc_date(col("transaction_date"))
    )


def deduplicate_sales(sales: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply `filter_valid_sales`, drop exact duplicates and select ``columns``. Distinct rows sharing an id are kept.

    Rows are compared by a 128-bit fingerprint to avoid shuffling the unselected columns, which are most of a row.
    """
    # xxhash64 skips nulls, so null flags are needed to distinguish (1, null) from (null, 1).
    hash_inputs = [*sales.columns, *map(isnull, sales.columns)]
    fingerprint = (
        xxhash64(lit(name), *hash_inputs).alias(name) for name in _FINGERPRINT_COLUMNS
    )
    return (
        filter_valid_sales(sales)
        .select(*columns, *fingerprint)
        .distinct()
        .drop(*_FINGERPRINT_COLUMNS)
    )


def normalise_address() -> dict[str, Column]:
    """Return expressions that normalise the address columns for matching, replacing nulls with empty strings."""
    normalised = {name: normalise_name(col(name)) for name in ADDRESS_COLUMNS} | {
        "postcode": compact_postcode(col("postcode"))
    }
    return {name: coalesce(column, lit("")) for name, column in normalised.items()}


def filter_sales_with_address(sales: DataFrame) -> DataFrame:
    """Normalise addresses and keep sales that have both a postcode and a house number or name (``paon``)."""
    return sales.withColumns(normalise_address()).filter(
        (col("postcode") != "") & (col("paon") != "")
    )


def validate_download(lines: DataFrame) -> DataFrame:
    """Parse each non-blank CSV line into a typed sale with a rejection ``reason``, which is null for valid rows."""
    line, fields = col("csv_line"), col("fields")
    split_lines = lines.filter(has_content(line)).select(
        "line_no", line, split_fields(line).alias("fields")
    )
    parsed = cast_sales_columns(
        split_lines.withColumns(
            {
                "field_count": size(fields),
                **fields_to_columns(fields, SALE_SCHEMA.names),
            }
        )
    )
    validation_error = (
        when(col("field_count") < len(SALE_SCHEMA), "short")
        .when(col("id").isNull(), "no_id")
        .when(zeroifnull("price_paid") <= 0, "bad_price")
        .when(col("transaction_date").isNull(), "bad_date")
    )
    parsed = materialize_as_parquet(
        parsed.withColumn("reason", validation_error).drop("fields")
    )
    duplicate_ids = (
        parsed.filter(col("reason").isNull())
        .groupBy("id")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("lines"))
        .filter(col("lines") > 1)
        .drop("lines")
    )
    reason = coalesce("reason", when(col("line_no") > col("first_line"), "repeated_id"))
    return (
        SkewAwareLookup(duplicate_ids, ["id"])
        .join(parsed, "left")
        .withColumn("reason", reason)
        .drop("first_line")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, most frequent string and maximum length.

    The input is scanned once and unpivoted, so two aggregations cover all columns.
    """

    def cast_to_string(field: StructField) -> Column:
        column = col(field.name)
        return (
            unix_micros(column) if isinstance(field.dataType, TimestampType) else column
        ).cast("string")

    string_values = df.select(
        *(cast_to_string(field).alias(field.name) for field in df.schema)
    )
    value_counts = (
        string_values.unpivot([], df.columns, "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    placeholder_rows = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)), lit(None), lit(0)
    )
    text, count = col("text"), col("count")
    is_string_column = col("column_name").isin(
        [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    )
    most_frequent = F.min(when(text.isNotNull(), struct(-count, text, count)))
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(text.isNull(), count)).alias("null_count"),
            F.count(text).alias("distinct_count"),
            zeroifnull(most_frequent["count"]).alias("top_count"),
            when(is_string_column, most_frequent["text"]).alias("top_text"),
            when(is_string_column, F.max(length(text))).alias("max_length"),
        )
    )


def curate_sales(sales: DataFrame) -> DataFrame:
    """Normalise postcode and town, and keep the latest valid sale per id, breaking ties by highest price."""
    normalised = filter_valid_sales(sales.filter(col("id").isNotNull())).withColumns(
        {
            "postcode": standard_postcode(col("postcode")),
            "town_city": normalise_name(col("town_city")),
        }
    )
    order_columns = ["transaction_date", "price_paid", "postcode", "town_city"]
    other_columns = [
        name for name in SALE_SCHEMA.names if name not in ("id", *order_columns)
    ]
    latest_sales = (
        normalised.groupBy("id")
        .agg(F.max(struct(*order_columns, *other_columns)).alias("sale"))
        .select("id", "sale.*")
    )
    return latest_sales.select(
        *SALE_SCHEMA.names,
        substring_index("postcode", " ", 1).alias("postcode_district"),
        year(timestamp_to_utc_date(col("transaction_date"))).alias("sale_year"),
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep change records with a non-null sale id and a known record status."""
    return changes.filter(
        col("id").isNotNull() & col("record_status").isin(ADDED, CHANGED, DELETED)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change record for each sale, by ``published_at`` and then ``change_id``."""
    value_columns = [name for name in SALE_SCHEMA.names if name != "id"]
    latest_change = F.max(
        struct("published_at", "change_id", "record_status", *value_columns)
    ).alias("last")
    return (
        filter_valid_changes(changes)
        .groupBy("id")
        .agg(latest_change)
        .select("id", "last.*")
    )


def find_duplicate_registrations(sales: DataFrame) -> DataFrame:
    """Find sales registered under multiple ids with the same address, day and price."""
    return (
        filter_sales_with_address(
            sales.dropna(subset=["id", "price_paid", "transaction_date"])
        )
        .select(
            *ADDRESS_COLUMNS,
            timestamp_to_utc_date(col("transaction_date")).alias("sale_day"),
            "price_paid",
            "id",
        )
        .distinct()
        .groupBy(*ADDRESS_COLUMNS, "sale_day", "price_paid")
        .agg(
            F.count("*").alias("id_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(col("id_count") > 1)
    )


def find_street_variants(sales: DataFrame, max_distance: int = 3) -> DataFrame:
    """Fuzzy-match street names to more frequent ones in the same postcode, keeping the most frequent match."""
    postcode = compact_postcode(col("postcode"))
    street = normalise_name(col("street"))
    streets = sales.groupBy(postcode.alias("postcode"), street.alias("text")).agg(
        (-F.count("*")).alias("rank")
    )
    valid_streets = streets.filter((col("postcode") != "") & (col("text") != ""))
    return find_best_fuzzy_matches(valid_streets, ["postcode"], max_distance).select(
        "postcode",
        col("probe.text").alias("street"),
        col("entry.text").alias("usual_street"),
        levenshtein("probe.text", "entry.text", max_distance).alias("edit_distance"),
        (-col("probe.rank")).alias("street_rows"),
        (-col("entry.rank")).alias("usual_rows"),
    )
