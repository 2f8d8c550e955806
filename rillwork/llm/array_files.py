"""A file format for named NumPy arrays, written by tasks to a shared directory and memory-mapped by readers.

A file starts with the 8-byte magic ``RILLARR1`` and the length of a JSON header as a little-endian 64-bit integer. The
header stores each array's dtype, length and byte offset relative to the end of the header. Arrays are aligned to
8-byte boundaries.
"""

import json
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

_MAGIC = b"RILLARR1"
_PREFIX_BYTES = 16


def is_mounted(uri: str) -> bool:
    """Check whether files under ``uri`` can be memory-mapped. Files in remote storage are read into memory instead."""
    return uri.startswith(("file:", "/"))


def write_arrays(
    folder: str, stem: str, arrays: Mapping[str, np.ndarray]
) -> tuple[str, int]:
    """Write ``arrays`` to a new file and return its name and size in bytes.

    Each call generates a unique file name, so retried or speculative task attempts never collide.
    Readers use only the names returned by successful tasks.
    """
    layout, data_size = {}, 0
    for name, array in arrays.items():
        layout[name] = (array.dtype.str, len(array), data_size)
        data_size += array.nbytes + -array.nbytes % 8
    header = json.dumps(layout).encode()
    header += b" " * (-len(header) % 8)

    filesystem, path = _open(folder)
    filesystem.create_dir(path)
    file_name = f"{stem}-{uuid.uuid4().hex[:12]}.bin"
    with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
        stream.write(_MAGIC + len(header).to_bytes(8, "little") + header)
        for array in arrays.values():
            stream.write(pa.py_buffer(np.ascontiguousarray(array)))
            stream.write(bytes(-array.nbytes % 8))
    return file_name, _PREFIX_BYTES + len(header) + data_size


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return a file's arrays as read-only views. Mounted files are memory-mapped, so pages are loaded on demand."""
    filesystem, path = _open(uri)
    with (
        pa.memory_map(path) if is_mounted(uri) else filesystem.open_input_file(path)
    ) as source:
        buffer = source.read_buffer()
    prefix = buffer[:_PREFIX_BYTES].to_pybytes()
    if not prefix.startswith(_MAGIC):
        raise ValueError(f"{uri} is not a file of arrays")
    data_start = _PREFIX_BYTES + int.from_bytes(prefix[len(_MAGIC) :], "little")
    layout = json.loads(buffer[_PREFIX_BYTES:data_start].to_pybytes())
    return {
        name: np.frombuffer(buffer, dtype, length, data_start + offset)
        for name, (dtype, length, offset) in layout.items()
    }


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(uri):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
