"""Write one file per row with a custom file name, which Spark's built-in writers cannot do."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def write_named_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to its ``file_name`` and yield the names. Retries are idempotent."""
    filesystem, folder = FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(folder_uri, safe=":/@"))
    )
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            path = f"{folder}/{quote(name, safe='')}"
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_name"])
