"""File system helpers and checkpointing of intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("made_in_scope")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._hadoop_path = self._hadoop.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same directory on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            child.getPath().getName()
            for child in self._files.listStatus(self._location)
        )

    def contains(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._location).getLength()

    def touch(self, name: str) -> None:
        self._files.create(self._child(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def copy(self, name: str, dest: "Folder", new_name: str) -> None:
        source = self._child(name)
        target = dest._child(new_name)
        self._hadoop.FileUtil.copy(
            self._files, source, dest._files, target, False, self._settings
        )

    def replace_file(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a hidden temp file name, then atomically rename it to ``name``."""
        temp_name = f".{uuid.uuid4().hex}-{name}"
        write_fn(temp_name)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._child(temp_name), self._child(name), options)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class ScratchFolder(Folder):
    """A temporary directory on shared storage. This library never deletes any other directory.

    It is deleted when the application ends or the enclosing :func:`scratch_scope` exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self._spark = spark
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        _scoped_folders.get([]).append(self)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back. Each directory holds a single table."""
        path = f"{self.path}/rows"
        with freeing_shuffle_files(rows.sparkSession):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class IterationCheckpoint:
    """A loop checkpoint. Each write deletes the previous one, so only the latest is readable."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, ScratchFolder(self._spark)
        checkpointed_df = self._latest.store(rows)
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df

    def store_measuring(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        return _store_with_metrics(self.store, rows, metrics)


@contextmanager
def freeing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="seasongap-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/seasongap/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, by default in the same session.

    Unlike caching, this survives executor loss, truncates lineage in iterative jobs and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    return ScratchFolder(spark or rows.sparkSession).store(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same pass."""
    return _store_with_metrics(materialize, rows, metrics)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and sort order."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return store_fn(rows.observe(observation, *metric_columns)), observation.get
