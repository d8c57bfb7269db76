"""Read and write the property-sales download, a headerless CSV whose first 14 fields form a sale record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.functions.csv_text import DIALECT
from eventlake.functions.numbers import parse_integer
from eventlake.functions.sales import parse_sale_time
from eventlake.schemas import SALE_SCHEMA

_RAW_SALE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in SALE_SCHEMA.names]
)


def read_sales_download(spark: SparkSession, path: str) -> DataFrame:
    """Read one sale per non-blank line. Malformed or missing fields become null, and extra fields are dropped."""
    return cast_sales_columns(
        spark.read.schema(_RAW_SALE_SCHEMA).options(**DIALECT).csv(path)
    )


def cast_sales_columns(raw_sales: DataFrame) -> DataFrame:
    """Parse the price and date strings into their schema types.

    The CSV reader's built-in timestamp parsing accepts either a single format or almost anything, such as a bare year.
    """
    return raw_sales.withColumns(
        {
            "price_paid": parse_integer(col("price_paid"), "int"),
            "transaction_date": parse_sale_time(col("transaction_date")),
        }
    )


def write_download_files(lines: DataFrame, path: str) -> None:
    """Write the ``csv_line`` column as text files in a new directory."""
    lines.select("csv_line").write.text(path)
