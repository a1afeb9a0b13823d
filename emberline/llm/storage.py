"""Files that the corpus operators keep in the session's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from emberline.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder as a URI, for files that tasks write themselves."""
    path = work_dir(spark, name)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def store_of(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system a URI lies in, and the path there."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def create(uri: str):
    """A stream that writes a new file; its folder is made if need be."""
    store, path = store_of(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)
