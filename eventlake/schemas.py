"""Explicit schema definitions. The library never uses schema inference."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(
    base_fields: Iterable[StructField] = (), /, **fields: DataType
) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# The CSV header written by producers. Readers skip it and map fields by position.
LANDING_HEADER = ("asset", "ts", "value", "comments")

# One record of a landing file.
READING_SCHEMA = _build_schema(
    asset_number=StringType(),
    ts=LongType(),
    sensor_value=DoubleType(),
    description=StringType(),
)

# Maps the landing zone's date partition folders to column names.
FOLDER_COLUMNS = {"year": "folder_year", "month": "folder_month", "day": "folder_day"}
FOLDER_DATE_COLUMNS = tuple(FOLDER_COLUMNS.values())

# The cleaned events table.
EVENT_SCHEMA = _build_schema(
    asset_number=StringType(),
    event_ts=LongType(),
    event_date=TimestampType(),
    date_key=IntegerType(),
    sensor_value=DoubleType(),
    description=StringType(),
    ingest_year=IntegerType(),
    ingest_month=IntegerType(),
    ingest_day=IntegerType(),
)

# The number of rows loaded from a landing file into the events table, and the batch that loaded them.
LEDGER_ENTRY_SCHEMA = _build_schema(
    file_path=StringType(), loaded_rows=LongType(), batch_no=LongType()
)

# A reading that is an outlier relative to its asset's baseline.
ALERT_SCHEMA = _build_schema(
    READING_SCHEMA[:3],
    baseline_mean=DoubleType(),
    baseline_stddev=DoubleType(),
    z_score=DoubleType(),
)

# One property sale, in the source file's field order. paon is the house number or name; saon is the flat within it.
SALE_SCHEMA = _build_schema(
    id=StringType(),
    price_paid=IntegerType(),
    transaction_date=TimestampType(),
    postcode=StringType(),
    property_type=StringType(),
    new_build=StringType(),
    estate_type=StringType(),
    paon=StringType(),
    saon=StringType(),
    street=StringType(),
    locality=StringType(),
    town_city=StringType(),
    district=StringType(),
    county=StringType(),
)

# The schema of each dataset in a data directory.
DATASET_SCHEMAS = {
    "sensor_readings": _build_schema(
        READING_SCHEMA,
        **dict.fromkeys(FOLDER_DATE_COLUMNS, IntegerType()),
        landed_at=TimestampType(),
    ),
    "landing_files": _build_schema(
        file_path=StringType(), landed_at=TimestampType(), csv_text=StringType()
    ),
    "workspace_users": _build_schema(user_id=LongType(), user_name=StringType()),
    "sandbox_deletes": _build_schema(
        request_id=LongType(),
        user_id=LongType(),
        asset_number=StringType(),
        from_ts=LongType(),
        to_ts=LongType(),
    ),
    "property_sales": SALE_SCHEMA,
    "property_csv_lines": _build_schema(line_no=LongType(), csv_line=StringType()),
    "property_changes": _build_schema(
        SALE_SCHEMA,
        change_id=LongType(),
        published_at=TimestampType(),
        record_status=StringType(),
    ),
}
