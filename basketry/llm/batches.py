"""Helpers for operators that run numpy code over Arrow batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

#: Characters of text that one numpy step handles at once; a longer text is a step of its own.
BLOCK_CHARS = 1 << 21


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_blocks(texts: pa.Array, limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of at most ``limit`` characters or one text. Null: empty."""
    block: list[str] = []
    size = 0
    for item in texts:
        text = item.as_py() or ""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def list_array(lengths, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Lists of the given lengths, cut from ``values`` one after another."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Tables of the rows in order, and where the groups with one value in the first column lie in them.

    The batches hold the rows sorted by that column, which is a whole number; no group is cut.
    """

    def grouped(parts: list[pa.RecordBatch]) -> tuple[pa.Table, list[tuple[int, int]]]:
        table = pa.Table.from_batches(parts)
        keys = table.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        return table, list(zip(edges, edges[1:]))

    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield grouped([*pending, batch.slice(0, last)])
            pending = []
        elif pending and pending[-1].column(0)[0].as_py() != keys[0]:
            yield grouped(pending)
            pending = []
        pending.append(batch.slice(last))
    if pending:
        yield grouped(pending)
