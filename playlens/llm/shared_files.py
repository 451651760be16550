"""Model files that every executor maps into memory instead of holding a copy per task."""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from playlens.session import work_path

ALIGNMENT = 64


def pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays one after the other behind a header of their number, types, sizes and places."""
    header = np.zeros((len(arrays) + 1, 3), np.int64)
    header[0, 0] = len(arrays)
    place, parts = -(-header.nbytes // ALIGNMENT) * ALIGNMENT, []
    for i, array in enumerate(arrays, 1):
        header[i] = ord(array.dtype.char), len(array), place
        padded = -(-array.nbytes // ALIGNMENT) * ALIGNMENT
        parts.append(array.tobytes().ljust(padded, b"\0"))
        place += padded
    return header.tobytes().ljust(-(-header.nbytes // ALIGNMENT) * ALIGNMENT, b"\0") + b"".join(parts)


def unpack(data: np.ndarray) -> list[np.ndarray]:
    """Views of the arrays in packed bytes; nothing is copied."""
    count = int(data[:8].view(np.int64)[0])
    header = data[:24 * (count + 1)].view(np.int64).reshape(-1, 3)[1:]
    return [data[at:at + size * np.dtype(chr(kind)).itemsize].view(chr(kind)) for kind, size, at in header.tolist()]


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Send ``content`` to all executors as a file; returns the name for :func:`open_shared`."""
    name = f"{name}-{uuid.uuid4().hex}"
    folder = work_path(spark, "model")
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(f"{root}/{name}") as out:
        out.write(content)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def open_shared(name: str) -> list[np.ndarray]:
    """The arrays of a shared file, mapped into memory."""
    return unpack(np.memmap(SparkFiles.get(name), np.uint8, "r"))
