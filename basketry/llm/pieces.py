"""SentencePiece encoding that keeps offsets, and decoding.

The text is normalised the way the model prescribes: at each place the longest
entry of the model's compiled character map is replaced. Each normalised byte
remembers the source bytes it came from, so every piece can be projected back
to the bytes of the original text that it covers.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from basketry.llm.batches import list_array, text_blocks

ENCODED = "ids array<int>, begins array<int>, ends array<int>"
SPACE_MARK = "▁".encode()
#: Piece kinds in a model file.
UNKNOWN, CONTROL, BYTE = 2, 3, 6


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, data[at : at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings and their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size :]
        self.first: dict[str, bool] = {}

    def longest(self, data: bytes, at: int) -> tuple[int, bytes, int]:
        """Length and replacement of the longest entry at ``at`` (length 0: none), and how far the trie goes."""
        found, replacement, i = 0, b"", at
        node = self._below(0)
        while i < len(data):
            node ^= data[i]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != data[i]:
                break
            i += 1
            node = self._below(node)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found, replacement = i - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found, replacement, i - at

    def _below(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 512) >> 6))

    def changes(self, text: str, data: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Source byte ranges that the map replaces, in order, with their replacements."""
        if not self.units:
            return
        for char in set(text) - self.first.keys():
            raw = char.encode()
            self.first[char] = self.longest(raw, 0)[2] == len(raw)
        starts = [re.escape(c.encode()) for c in set(text) if self.first[c]]
        if not starts:
            return
        done = 0
        for match in re.finditer(b"|".join(starts), data):
            if match.start() >= done:
                size, replacement, _ = self.longest(data, match.start())
                if size:
                    done = match.start() + size
                    yield match.start(), done, replacement


class PieceModel:
    """A SentencePiece model with byte fallback, its normaliser and the length of each piece."""

    def __init__(self, data: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=data)
        lengths: list[int] = []
        kinds: set[int] = set()
        settings: dict[int, int | bytes] = {}
        for field, value in message_fields(data):
            if field == 1:
                piece = dict(message_fields(value))
                kind = piece.get(3, 1)
                kinds.add(kind)
                lengths.append(1 if kind == BYTE else 0 if kind in (UNKNOWN, CONTROL) else len(piece[1]))
            elif field == 3:
                settings = dict(message_fields(value))
        if BYTE not in kinds:
            raise ValueError("the model has no byte fallback, so unknown characters have no piece of their own")
        self.lengths = np.array(lengths)
        self.character_map = CharacterMap(settings.get(2, b""))
        self.dummy_prefix = bool(settings.get(3, 1))
        self.squeeze_spaces = bool(settings.get(4, 1))

    def normalise(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised bytes, and for each the start and end of its source bytes."""
        data = text.encode()
        parts, starts, stops, done = [], [], [], 0
        for begin, end, replacement in [*self.character_map.changes(text, data), (len(data), len(data), b"")]:
            parts += [data[done:begin], replacement]
            starts += [np.arange(done, begin), np.full(len(replacement), begin)]
            stops += [np.arange(done + 1, begin + 1), np.full(len(replacement), end)]
            done = end
        out = np.frombuffer(b"".join(parts), np.uint8)
        start, stop = np.concatenate(starts), np.concatenate(stops)
        space = out == 32
        if self.squeeze_spaces and len(out):
            keep = ~(space & np.append(True, space[:-1]))
            last = np.flatnonzero(~space)[-1:] + 1
            keep[last[0] if len(last) else 0 :] = False
            out, start, stop, space = out[keep], start[keep], stop[keep], space[keep]
        if self.dummy_prefix and len(out):
            out, space = np.append(np.uint8(32), out), np.append(True, space)
            start, stop = np.append(start[0], start), np.append(start[0], stop)
        width = np.where(space, len(SPACE_MARK), 1)
        return out.tobytes().replace(b" ", SPACE_MARK), np.repeat(start, width), np.repeat(stop, width)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of each text, and the original bytes that each id covers (start, end)."""
        encoded = []
        for text, ids in zip(texts, self.processor.encode(texts, num_threads=1), strict=True):
            ids = np.array(ids, np.int32)
            normal, start, stop = self.normalise(text)
            ends = np.cumsum(self.lengths[ids])
            if len(ids) and ends[-1] != len(normal):
                raise ValueError("the pieces don't cover the normalised text")
            begins = ends - self.lengths[ids]
            encoded.append((ids, start[begins].astype(np.int32), stop[ends - 1].astype(np.int32)) if len(ids) else (ids, ids, ids))
        return encoded


@functools.lru_cache(maxsize=2)
def _model(data: bytes) -> PieceModel:
    return PieceModel(data)


def encode_pieces(texts: DataFrame, model_path: str | Path, text: str = "text", into: str = "encoded") -> DataFrame:
    """Replace column ``text`` by ``into``: the ids of its pieces and the original bytes that each covers.

    ``ids``, ``begins`` and ``ends`` run in parallel; a piece covers the UTF-8 bytes from
    its begin up to its end. The mark that the model puts before the first word covers no
    bytes. Null and empty texts have no pieces. Other columns stay, but for one already
    named ``into``. The model file is read once by the driver and sent to the executors.
    """
    model = texts.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    others = texts.drop(text, into)
    names = [*others.columns, into]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            # Offsets take more room than the text, so they leave in small batches.
            for block in text_blocks(batch.column(batch.num_columns - 1)):
                found = _model(model.value).encode(block)
                lengths = [len(ids) for ids, _, _ in found]
                lists = [list_array(lengths, np.concatenate(part), pa.int32()) for part in zip(*found, strict=True)]
                rest = batch.slice(done, len(block)).columns[:-1]
                done += len(block)
                yield pa.RecordBatch.from_arrays([*rest, pa.StructArray.from_arrays(lists, ["ids", "begins", "ends"])], names)

    schema = StructType([*others.schema.fields, StructField(into, StructType.fromDDL(ENCODED))])
    return texts.select(*others.columns, text).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str | Path, ids: str | Column = "ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the text that the ids stand for. No ids or null: an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf(returnType="string")
    def decode(column: pa.Array) -> pa.Array:
        processor, numbers = _model(model.value).processor, column.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([processor.decode(x.tolist()) for x in np.split(numbers, ends)[:-1]], pa.string())

    return encoded.withColumn(into, decode(ids if isinstance(ids, Column) else F.col(ids)))
