"""Binary files in the folder that all executors share, read and written from tasks."""

import re
import uuid
from typing import BinaryIO

import numpy as np
import pyarrow.fs as fs


def _place(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def unique_name(folder: str, kind: str) -> str:
    """A new name for each attempt of a task, so that a repeated attempt never meets the files of a lost one."""
    return f"{folder}/{kind}-{uuid.uuid4().hex}"


def open_new(path: str) -> BinaryIO:
    where, name = _place(path)
    where.create_dir(name.rpartition("/")[0])
    return where.open_output_stream(name)


def open_read(path: str):
    """A seekable file."""
    where, name = _place(path)
    return where.open_input_file(name)


def save_array(path: str, values: np.ndarray) -> None:
    with open_new(path) as out:
        out.write(np.ascontiguousarray(values).data if len(values) else b"")


def map_array(path: str, kind: type) -> np.ndarray:
    """An array file, memory-mapped where the folder is mounted and read into memory elsewhere."""
    where, name = _place(path)
    if not where.get_file_info(name).size:
        return np.zeros(0, kind)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with where.open_input_file(name) as file:
        return np.frombuffer(file.readall(), kind)
