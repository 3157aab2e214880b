"""Directory operations on any Hadoop-compatible file system, and session scratch space."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scratch_roots: dict[tuple[str, str | None], str] = {}
_scratch_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory whose children are published atomically by writing to a hidden staging path and renaming it.

    Like a Structured Streaming checkpoint, it requires a file system with atomic renames and one writer per name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_children: set[str] = set()

    def child(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the child `name` exists."""
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of the child file or directory `name`."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths that match a glob, excluding staging and hidden paths."""
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._at(pattern)) or ()
        )
        relative_paths = ("/".join(path.split("/")[-depth:]) for path in paths)
        return sorted(
            name for name in relative_paths if not name.startswith(("_", "."))
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a staging directory, then rename it to `name`. No-op if `name` exists."""
        if not self.has(name):
            with self.staging() as staging_name:
                write_fn(self.child(staging_name))
                if self.reveal(staging_name, name):
                    self._own_children.add(name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique hidden child name to write to, and delete anything left there on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self._own_children.add(name)
        try:
            yield name
        finally:
            self.retire(name)

    def reveal(self, staging_name: str, name: str) -> bool:
        """Commit a staged child by renaming it to `name`. Return False if an earlier attempt already committed it."""
        target = self._at(name)
        if self._files.exists(target):
            return False
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(staging_name), target):
            raise OSError(
                f"could not rename {self.child(staging_name)} to {self.child(name)}"
            )
        return True

    def retire(self, name: str) -> None:
        """Delete a child staged or published by this instance. Anything else, such as older output, is kept."""
        if name in self._own_children:
            self._own_children.remove(name)
            self._files.delete(self._at(name), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the Spark application exits, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return self.child(name)

    def is_local(self) -> bool:
        """Return whether the directory is on a local disk or mount rather than in remote storage."""
        return self._files.getUri().getScheme() == "file"

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder `spark.checkpoint.dir`.

    What is written there is kept until the application ends, or the enclosing `scratch_scope`.
    """
    return f"{_scratch_scope.get() or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths allocated in this context on exit, so they don't accumulate in long-running jobs."""
    root = Folder(spark, _get_scratch_root(spark))
    with root.staging() as name:
        token = _scratch_scope.set(root.child(name))
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space and read it back, so it is computed once and survives executor loss."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _scratch_lock:
        if cache_key not in _scratch_roots:
            parent_dir = checkpoint_dir or _get_local_temp_dir(sc.master)
            _scratch_roots[cache_key] = Folder(spark, parent_dir).temporary_child(
                "moodwire"
            )
        return _scratch_roots[cache_key]


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
