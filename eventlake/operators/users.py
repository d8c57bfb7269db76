"""Sandbox database naming for users and service accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from eventlake.functions.identifiers import ascii_lower, is_ascii, to_identifier
from eventlake.skew.lookup import SkewAwareLookup


def derive_database_names(users: DataFrame) -> DataFrame:
    """Derive each user's sandbox database name and count the users sharing it. The catalog ignores ASCII case."""
    database_name = to_identifier(col("user_name"))
    user_databases = users.select(
        "user_id",
        database_name.alias("database_name"),
        is_ascii(database_name).alias("is_ascii"),
        ascii_lower(database_name).alias("folded"),
    )
    name_counts = user_databases.groupBy("folded").agg(
        count("*").alias("sharing_users")
    )
    return SkewAwareLookup(name_counts, ["folded"]).join(user_databases).drop("folded")
