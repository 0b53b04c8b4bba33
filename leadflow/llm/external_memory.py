"""Task-local arrays and a priority queue that spill to disk when they no longer fit in memory.

Spill files are anonymous and are removed when the task ends, so a retry on another executor does not depend on them.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from leadflow.llm.arrays import find_runs


class Workspace(NamedTuple):
    """Scratch storage. Arrays over ``capacity`` items spill to ``folder`` and are processed ``block`` items at a time."""

    folder: str
    capacity: int = 1 << 23
    block: int = 1 << 15

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if size <= self.capacity:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def collect(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate chunks into one array, memory-mapped if it exceeds ``capacity``."""
        max_bytes = self.capacity * np.dtype(dtype).itemsize
        with tempfile.SpooledTemporaryFile(max_bytes, dir=self.folder) as file:
            for chunk in chunks:
                file.write(np.ascontiguousarray(chunk, dtype))
            if file.tell() > max_bytes:
                file.flush()
                return np.asarray(np.memmap(file, dtype, "r"))
            file.seek(0)
            return np.frombuffer(file.read(), dtype)

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


class SuffixQueue:
    """A priority queue of (position, common prefix length) tuples, with priorities 0 to ``size - 1`` each used once.

    Only the page with the smallest priorities is held in memory. Tuples for later pages are buffered, spilled to
    disk grouped by page, and read back once when their page is opened.
    """

    def __init__(
        self,
        workspace: Workspace,
        size: int,
        position_dtype: DTypeLike,
        prefix_dtype: DTypeLike,
    ):
        self._space, self._size = workspace, size
        self._record = np.dtype(
            [
                ("priority", np.int64),
                ("position", position_dtype),
                ("prefix", prefix_dtype),
            ]
        )
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._file: BinaryIO | None = None
        self._extents: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._open_page(0)

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
    ) -> None:
        """Push a batch of tuples. Priorities must be ascending and greater than any already popped."""
        num_in_page = (
            priorities.searchsorted(self._end)
            if self._end < self._size
            else len(priorities)
        )
        slots = priorities[:num_in_page] - self._start
        self._positions[slots], self._prefixes[slots] = (
            positions[:num_in_page],
            prefixes[:num_in_page],
        )
        self._present[slots] = True
        if num_in_page < len(priorities):
            self._buffer.append(
                np.rec.fromarrays(
                    [
                        priorities[num_in_page:],
                        positions[num_in_page:],
                        prefixes[num_in_page:],
                    ],
                    self._record,
                )
            )
            self._buffered += len(priorities) - num_in_page
            if self._buffered >= min(self._space.capacity, 32 * self._space.block):
                self._write_buffer()

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop all tuples in order, in batches. A batch stops at a missing priority, which the caller must then push."""
        try:
            while self._start < self._size:
                cursor = 0
                while cursor < len(self._present):
                    is_present = self._present[cursor : cursor + self._space.block]
                    if not is_present[0]:
                        raise LookupError(
                            f"priority {self._start + cursor} was never pushed"
                        )
                    end = cursor + (int(is_present.argmin()) or len(is_present))
                    yield self._positions[cursor:end], self._prefixes[cursor:end]
                    cursor = end
                self._write_buffer()
                self._open_page(self._end)
        finally:
            if self._file:
                self._file.close()

    def _write_buffer(self) -> None:
        if not self._buffer:
            return
        records = np.concatenate(self._buffer)
        records = records[records["priority"].argsort(kind="stable")]
        pages = records["priority"] // self._space.capacity
        self._file = self._file or self._space.file()
        for start, count in zip(*find_runs(pages)):
            self._extents[pages[start] * self._space.capacity].append(
                (self._file.seek(0, 2), count)
            )
            self._file.write(records[start : start + count].tobytes())
        self._buffer, self._buffered = [], 0

    def _open_page(self, start: int) -> None:
        self._start, self._end = start, min(start + self._space.capacity, self._size)
        self._present = np.zeros(self._end - start, bool)
        self._positions = np.empty(self._end - start, self._record["position"])
        self._prefixes = np.empty(self._end - start, self._record["prefix"])
        for offset, count in self._extents.pop(start, []):
            self._file.seek(offset)
            records = np.frombuffer(
                self._file.read(count * self._record.itemsize), self._record
            )
            self.push(records["priority"], records["position"], records["prefix"])
