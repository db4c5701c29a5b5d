"""List, open and write files from inside Spark tasks.

Spark's built-in readers skip empty files and names that start with a dot or an underscore, and load an
entire file into a single value. Arrow's file systems list every file and support random access.
"""

from __future__ import annotations

import io
import shutil
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType

LISTING_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)

_BUFFER_BYTES = 2**18
_FILES_PER_BATCH = 10_000


class Storage:
    """File access by `location`, a percent-encoded URI, with one cached connection per file system."""

    def __init__(self) -> None:
        self._stores: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def open(self, file: dict) -> BinaryIO:
        """Open a row's `location` or `payload` as a binary stream. The stream is empty if both are null."""
        if file.get("location") is None:
            return io.BytesIO(file.get("payload") or b"")
        filesystem, path = self._resolve(file["location"])
        return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)

    def save(self, content: BinaryIO, location: str) -> int:
        """Create or overwrite a file, and return its size in bytes."""
        filesystem, path = self._resolve(location)
        with filesystem.open_output_stream(path, compression=None) as target:
            shutil.copyfileobj(content, target, _BUFFER_BYTES)
            return target.tell()

    def make_folder(self, location: str) -> None:
        """Create a directory and its parents if they don't exist."""
        filesystem, path = self._resolve(location)
        filesystem.create_dir(path)

    def entries(self, location: str, recursive: bool) -> Iterator[dict]:
        """List the file or directory contents at `location`. Directory entries have a null size."""
        filesystem, path = self._resolve(location)
        root_info = filesystem.get_file_info(path)
        file_infos = (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(FileSelector(path, recursive=recursive))
        )
        return (
            _to_listing_entry(
                location + quote(info.path.removeprefix(root_info.path)), info
            )
            for info in file_infos
            if _exists(info)
        )

    def _resolve(self, location: str) -> tuple[FileSystem, str]:
        # Hadoop and Arrow use different URI schemes for S3.
        uri = urlsplit(location.replace("s3a://", "s3://", 1))
        if uri[:2] not in self._stores:
            filesystem, path = FileSystem.from_uri(uri.geturl())
            self._stores[uri[:2]] = filesystem, path.removesuffix(unquote(uri.path))
        filesystem, prefix = self._stores[uri[:2]]
        return filesystem, prefix + unquote(uri.path)


def iter_files(batch: pa.RecordBatch) -> Iterator[dict]:
    """Iterate lazily over a batch's rows so that only one payload is copied at a time."""
    return (batch.slice(index, 1).to_pylist()[0] for index in range(len(batch)))


def list_batches(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Expand each `location` into its listing entries, passing through rows already known to be files."""
    storage = Storage()
    input_rows = (row for batch in batches for row in batch.to_pylist())
    entries = (
        entry
        for row in input_rows
        for entry in (
            storage.entries(row["location"], recursive)
            if row.get("size") is None
            else [row]
        )
    )
    while chunk := list(islice(entries, _FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, LISTING_SCHEMA)


def write_batches(
    batches: Iterable[pa.RecordBatch], folder: str, name: str, kept: list[str]
) -> Iterator[pa.RecordBatch]:
    """Write each file under `folder` at the path in column `name`, and yield the `kept` columns plus `size`."""
    storage = Storage()

    def save_file(file: dict) -> int:
        path = quote(str(file[name]))
        if "/" in path:
            storage.make_folder(f"{folder}/{path.rpartition('/')[0]}")
        with storage.open(file) as content:
            return storage.save(content, f"{folder}/{path}")

    for batch in batches:
        yield batch.select(kept).append_column(
            "size", pa.array(list(map(save_file, iter_files(batch))), pa.int64())
        )


def _exists(info: FileInfo) -> bool:
    return info.type in (FileType.File, FileType.Directory)


def _to_listing_entry(location: str, info: FileInfo) -> dict:
    return {
        "location": location,
        "file_name": info.base_name,
        "modified_at": info.mtime,
        "size": info.size,
    }
