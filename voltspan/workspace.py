"""File system helpers and scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCRATCH_SETTING = "spark.checkpoint.dir"

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        hadoop_path = self._to_path(self.path)
        if not self._fs.exists(hadoop_path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(hadoop_path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._fs.getContentSummary(self._to_path(self.path)).getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self.child(name)))

    def read(self, name: str) -> str:
        with closing(self._fs.open(self._to_path(self.child(name)))) as file:
            return file.readAllBytes().decode()

    def write(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._to_path(self.child(name)), False)) as file:
            file.write(text.encode())

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(
            self._to_path(self.child(name)), self._to_path(self.child(new_name))
        ):
            raise OSError(f"Could not rename {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names they created in this run."""
        self._fs.delete(self._to_path(self.child(name)), True)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._to_path(path))
        self._fs.deleteOnExit(self._to_path(path))
        return path


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(f"Set {SCRATCH_SETTING} to a folder that all executors share")


def _run_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    if root not in _run_folders:
        _run_folders[root] = Folder(spark, root).make_temporary("voltspan")
    return _run_folders[root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared scratch directory.

    The path is deleted when the application exits or an enclosing :func:`scratch_scope` ends.
    """
    return (
        f"{_scope_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they do not accumulate in long-running jobs."""
    parent = Folder(spark, _run_folder(spark))
    name = f"scope-{uuid.uuid4().hex}"
    token = _scope_folder.set(parent.child(name))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        parent.remove(name)


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by materializing ``df`` to a scratch table and reading it back."""
    return save(df, scratch_path(df.sparkSession, prefix))


def stage_bucketed(
    df: DataFrame, prefix: str, column: str, num_buckets: int, **options: str
) -> DataFrame:
    """Like :func:`stage`, but bucketed so aggregations, windows and joins on ``column`` avoid a shuffle.

    Spark stores bucketing metadata in the catalog, so the table stays registered until it has been loaded.
    """
    spark = df.sparkSession
    table_name = f"voltspan_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(min(num_buckets, _MAX_BUCKETS), column)
    writer.saveAsTable(
        table_name, format="parquet", path=scratch_path(spark, prefix), **options
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame``, this does not start Python workers."""
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )
