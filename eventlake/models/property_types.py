"""Predict a sale's property type from its price, tenure and address."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    col,
    count_if,
    floor,
    lit,
    log,
    trim,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from eventlake.models.prices import PRICE_COLUMNS, PriceModel
from eventlake.operators.sales_cleaning import deduplicate_sales, normalise_address
from eventlake.skew.lookup import SkewAwareLookup
from eventlake.storage.scratch import materialize, materialize_as_parquet

# Detached, semi-detached, terraced, flat and other.
TYPE_CODES = ["D", "S", "T", "F", "O"]

_TENURE = ("estate_type", "new_build")
_SHARE_BIN_WIDTH = 0.25
_LOG_PRICE_BIN_WIDTH = 0.05
_CASE_PARTITIONS = 8


def predict_types(sales: DataFrame, from_year: int, seed: int = 0) -> DataFrame:
    """Train on labelled sales before ``from_year`` and return all other sales with a ``predicted_type``.

    The model is a decision tree. Its features are the address's property type history, the price relative to the
    predicted price for the town and year, the tenure, and whether the address has a flat or house number.
    """
    is_flat = trim("saon") != ""
    is_numbered = col("paon").rlike(r"\A *[0-9]")
    address_cols = [
        _address_key().alias("address"),
        is_flat.alias("is_flat"),
        is_numbered.alias("is_numbered"),
    ]
    input_cols = [*PRICE_COLUMNS, *_TENURE, "property_type", *address_cols]
    is_training_row = (
        col("property_type").isin(TYPE_CODES) & (year("sale_day") < from_year)
    ).eqNullSafe(True)
    training_df = materialize_as_parquet(
        deduplicate_sales(sales, *input_cols).filter(is_training_row)
    )
    inference_df = deduplicate_sales(
        sales, "id", "transaction_date", *input_cols
    ).filter(~is_training_row)
    output_cols = ["id", "transaction_date", "price_paid", "property_type"]
    if training_df.isEmpty():
        return inference_df.select(
            *output_cols, lit(TYPE_CODES[-1]).alias("predicted_type")
        )

    price_model = PriceModel(training_df, _TENURE)
    type_indicators = {
        f"sold_as_{code}": col("property_type") == code for code in TYPE_CODES
    }
    type_counts = (
        count_if(is_type).alias(name) for name, is_type in type_indicators.items()
    )
    history_lookup = SkewAwareLookup(
        training_df.dropna(subset="address").groupBy("address").agg(*type_counts),
        ["address"],
    )
    features = _build_features(list(type_indicators)).alias("features")

    # Exclude each training sale's own type from its address history to prevent target leakage.
    leave_one_out_counts = {
        name: col(name) - is_type.cast("int")
        for name, is_type in type_indicators.items()
    }
    examples_df = history_lookup.join(
        price_model.predict(training_df), "left"
    ).withColumns(leave_one_out_counts)
    label = array_position(lit(TYPE_CODES), col("property_type")) - 1
    # The features have low cardinality, so the many training passes scan weighted rows instead of every sale.
    weighted_df = examples_df.groupBy(features, label.alias("label")).count()
    # Split thresholds are sampled. Fixed partitioning and ordering make the tree reproducible across runs and clusters.
    weighted_df = materialize(
        weighted_df.repartition(_CASE_PARTITIONS, "features").sortWithinPartitions(
            "features", "label"
        )
    )
    classifier = DecisionTreeClassifier(
        maxDepth=9,
        maxBins=64,
        minWeightFractionPerNode=0.002,
        weightCol="count",
        seed=seed,
    )
    model = classifier.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )

    enriched_df = history_lookup.join(price_model.predict(inference_df), "left")
    predictions_df = model.transform(
        enriched_df.select(*output_cols, array_to_vector(features).alias("features"))
    )
    return predictions_df.select(
        *output_cols,
        lit(TYPE_CODES)[col("prediction").cast("int")].alias("predicted_type"),
    )


def _address_key() -> Column:
    parts = normalise_address()
    return when(
        (parts["postcode"] != "") & (parts["paon"] != ""), xxhash64(*parts.values())
    )


def _build_features(history_cols: list[str]) -> Column:
    prior_sale_count = sum(col(name) for name in history_cols)
    features = [
        *(
            ceil(try_divide(name, prior_sale_count) / _SHARE_BIN_WIDTH)
            for name in history_cols
        ),
        floor(log(col("price_paid") / col("predicted_price")) / _LOG_PRICE_BIN_WIDTH),
        col("estate_type") == "L",
        col("new_build") == "Y",
        col("is_flat"),
        col("is_numbered"),
    ]
    return array(*(zeroifnull(feature.cast("int")) for feature in features))
