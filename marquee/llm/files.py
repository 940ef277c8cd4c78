"""Binary files that tasks write to and read from a shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyarrow import fs


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write ``path`` under another name and rename it when complete.

    Attempts of the same task write equal bytes, so the last one to finish may
    replace an earlier one.
    """
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0], recursive=True)
    part = f"{place}.{uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, place)


def open_file(path: str) -> BinaryIO:
    """Random access to ``path``."""
    store, place = fs.FileSystem.from_uri(path)
    return store.open_input_file(place)


def as_uri(folder: str) -> str:
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
