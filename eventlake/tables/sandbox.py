"""A per-user database and directory for experimenting on clones and samples of shared tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_user, lit

from eventlake.functions.identifiers import to_identifier
from eventlake.operators.comparison import side_by_side
from eventlake.operators.events import get_any_asset, filter_by_asset
from eventlake.storage import filesystem
from eventlake.storage.scratch import RunFolder, materialize
from eventlake.tables import catalog
from eventlake.tables.changes import delete_where
from eventlake.tables.clones import shallow_clone
from eventlake.tables.pinned import SnapshotTable


def current_user_database(spark: SparkSession) -> str:
    """Return the sandbox database name for the current session user."""
    return (
        spark.sql("SELECT 1")
        .select(to_identifier(current_user(), ascii_only=True))
        .first()[0]
    )


class Sandbox:
    """A workspace backed by the database ``name`` (default: the current user's), which is created if missing.

    If ``root`` is given, the sandbox is persistent and stores files under ``<root>/<name>``. Otherwise it is
    temporary: it creates its own directory for this run, and `close` removes everything it created.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ) -> None:
        self.spark = spark
        self.database = _validate_name(name or current_user_database(spark))
        self._own_root = None if root else RunFolder(spark, "sandbox")
        self.folder = filesystem.qualify_path(
            spark, f"{root or self._own_root.path}/{self.database}"
        )
        self._tables: set[str] = set()
        self._views: set[str] = set()
        self._made_database = False
        self._open_database()

    def clone(self, source: str, name: str) -> SnapshotTable:
        """Shallow-clone a table into the sandbox directory, or open the existing clone with that name.

        The clone is registered as the temporary view ``<database>_<name>``.
        """
        view = f"{self.database}_{_validate_name(name)}"
        if (
            self._own_root
            and view not in self._views
            and self.spark.catalog.tableExists(view)
        ):
            raise ValueError(
                f"{view} exists, and a sandbox for one run would drop it at its end"
            )
        self._views.add(view)
        return shallow_clone(
            self.spark, source, f"{self.folder}/clones/{name}"
        ).name_as(view)

    def save(self, df: DataFrame, name: str) -> str:
        """Write a DataFrame as a new sandbox table and return its qualified name."""
        table = f"{self.database}.{_validate_name(name)}"
        location = f"{self.folder}/tables/{name}"
        df.write.parquet(location)
        self._open_database()
        catalog.create_table(self.spark, table, df.schema, location)
        self._tables.add(table)
        return table

    def close(self) -> None:
        """Clean up a temporary sandbox: drop its clones, tables and database (if empty), and delete its directory."""
        if self._own_root:
            for view in self._views:
                self.spark.catalog.dropTempView(view)
            for table in self._tables:
                catalog.drop_table(self.spark, table)
            # Dropping a database also deletes its directory, so never drop a pre-existing one.
            if self._made_database:
                catalog.drop_database(self.spark, self.database)
            self._own_root.remove()

    def _open_database(self) -> None:
        """Create the database if missing. Called before each use, as the user's other runs may drop it when empty."""
        if not self.spark.catalog.databaseExists(self.database):
            catalog.create_database(
                self.spark, self.database, f"{self.folder}/database"
            )
            self._made_database = True


@dataclass(frozen=True)
class DeleteTrialResult:
    """The result of deleting an asset from a clone.

    ``rows_per_asset`` is materialized; the other DataFrames are only valid while the sandbox exists.
    """

    asset: str | None
    removed_rows: int
    files_before: DataFrame
    files_after: DataFrame
    left_in_clone: DataFrame
    left_in_source: DataFrame
    rows_per_asset: DataFrame

    def summary(self) -> str:
        """Return a human-readable summary of the row and file counts."""
        is_owned = col("owner") == "own"
        owned_before, owned_after = (
            df.filter(is_owned).count() for df in (self.files_before, self.files_after)
        )
        counts_df = filter_by_asset(self.rows_per_asset, self.asset).select(
            "clone_rows_after", "source_rows"
        )
        clone_count, source_count = counts_df.first() or (0, 0)
        return (
            f"Removed {self.removed_rows} rows of asset {self.asset!r}. The clone has {clone_count} left and the "
            f"source {source_count}. The clone owned {owned_before} files before and owns {owned_after} now."
        )


def run_asset_delete_trial(
    sandbox: Sandbox, source: str, asset: str | None = None, name: str = "events"
) -> DeleteTrialResult:
    """Delete an asset (default: an arbitrary one) from the sandbox's clone of ``source`` and report the changes."""
    clone = sandbox.clone(source, name)
    before_df = clone.read()
    files_before = clone.inventory()
    asset = get_any_asset(before_df) if asset is None else asset
    removed_rows = delete_where(clone, col("asset_number") == lit(asset))

    after_df = clone.read()
    source_df = catalog.read_table(sandbox.spark, source)
    counts_df = side_by_side(
        ["asset_number"],
        source_rows=source_df,
        clone_rows_before=before_df,
        clone_rows_after=after_df,
    )
    counts_df = counts_df.withColumn(
        "removed_rows", col("clone_rows_before") - col("clone_rows_after")
    )
    return DeleteTrialResult(
        asset=asset,
        removed_rows=removed_rows,
        files_before=files_before,
        files_after=clone.inventory(),
        left_in_clone=filter_by_asset(after_df, asset),
        left_in_source=filter_by_asset(source_df, asset),
        rows_per_asset=materialize(counts_df),
    )


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(
            f"A name is ASCII letters, digits and underscores, not {name!r}"
        )
    return name
