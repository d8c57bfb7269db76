"""Working storage under the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import is_local_mode
from eventlake.storage import filesystem

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean-up", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="eventlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet. Prefer this for large DataFrames that benefit from column pruning."""
    path = RunFolder(rows.sparkSession, "step") / "rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def tidy_run() -> Iterator[None]:
    """Clean up run directories and other registered resources on exit. Consume results inside the ``with`` block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing `tidy_run` exits. This is a no-op outside `tidy_run`."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


class RunFolder:
    """A uniquely named scratch directory for this run. The library never deletes any other kind of directory.

    It is created under the shared root unless ``parent`` is given. Its ``name`` is a valid identifier, so it can
    also be used as the run's database or stream name.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, parent: str | None = None
    ) -> None:
        if not re.fullmatch(r"[a-z_]+", purpose):
            raise ValueError(
                f"A purpose is lower-case letters and underscores, not {purpose!r}"
            )
        self._spark = spark
        self.name = f"{purpose}_{uuid4().hex}"
        self._path = (
            filesystem.qualify_path(
                spark, parent or f"{get_shared_root(spark)}/eventlake"
            )
            + f"/{self.name}"
        )
        filesystem.make_folder(spark, self._path)
        register_cleanup(self.remove)

    @property
    def path(self) -> str:
        """The fully qualified directory path."""
        return self._path

    def __truediv__(self, name: str) -> str:
        return f"{self._path}/{name}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = filesystem.resolve_path(self._spark, self._path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"Could not remove {self._path}")
