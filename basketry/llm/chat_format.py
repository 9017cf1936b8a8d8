"""Chat formatting with a loss mask that is aligned to the tokens by their offsets.

A conversation is written as ``<|endoftext|>role<|endoftext|>text`` for every turn and a
last ``<|endoftext|>``. That special token can't occur inside a role or text: every ``<|``
there gets a backslash between its characters, and one more if it already has some, so
the original can be restored exactly.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.batches import list_array

MARK = "<|endoftext|>"
FORMATTED = "struct<formatted:string,ids:array<int>,begins:array<int>,ends:array<int>,in_loss:array<boolean>>"
READ_BACK = "struct<turns:array<struct<role:string,text:string>>,trained:array<string>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The formatted conversation, and where the trained role's texts start and end in it."""
    parts, begins, ends, at = [], [], [], 0
    for role, text in turns:
        head = MARK + escape(role) + MARK
        body = escape(text)
        if role == trained_role:
            begins.append(at + len(head))
            ends.append(at + len(head) + len(body))
        at += len(head) + len(body)
        parts += [head, body]
    return "".join(parts) + MARK, np.array(begins, np.int64), np.array(ends, np.int64)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a formatted conversation was made of."""
    parts = [unescape(x) for x in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2], strict=True))


def inside(begins: np.ndarray, ends: np.ndarray, spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which tokens lie inside one of the sorted spans, found by binary search."""
    starts, stops = spans
    if not len(starts):
        return np.zeros(len(begins), bool)
    at = np.searchsorted(starts, begins, "right") - 1
    return (at >= 0) & (ends <= stops[at]) & (ends > begins)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    if tokenizer.token_to_id(MARK) is None:
        raise ValueError(f"the vocabulary has no token {MARK}")
    return tokenizer


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | Path,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, the formatted text, and its tokens.

    ``ids`` are the token ids, ``begins`` and ``ends`` the characters of the formatted text
    that each covers, and ``in_loss`` says which tokens belong to a text of ``trained_role``.
    Turns are taken in the given order, nulls first, and those of equal place by role and
    text; repeated turns stay. Null roles and texts count as empty, and a null conversation
    id is an id of its own. Other columns are ignored. A conversation is put together in
    one task, as it is one row of the result.
    """
    definition = turns.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    @F.arrow_udf(returnType=FORMATTED)
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition.value)
        rendered, tokens, masks = [], [], []
        for names, bodies in zip(roles, texts, strict=True):
            formatted, *spans = render(list(zip(names.as_py(), bodies.as_py(), strict=True)), trained_role)
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
            rendered.append(formatted)
            tokens.append(np.column_stack([np.array(encoded.ids, np.int32), offsets]))
            masks.append(inside(offsets[:, 0], offsets[:, 1], spans))
        flat = np.concatenate(tokens) if tokens else np.zeros((0, 3), np.int32)
        lengths = [len(x) for x in tokens]
        lists = [list_array(lengths, flat[:, i].copy(), pa.int32()) for i in range(3)]
        mask = list_array(lengths, np.concatenate(masks) if masks else np.array([], bool), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(rendered, pa.string()), *lists, mask], ["formatted", "ids", "begins", "ends", "in_loss"])

    row = F.struct(F.col(order).alias("place"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(row)).alias("__turns"))
    return whole.select(conversation, encode("__turns.role", "__turns.text").alias("__encoded")).select(conversation, "__encoded.*")


def read_back(formatted: Column, begins: Column, ends: Column, in_loss: Column) -> Column:
    """What a formatted conversation says: its turns, and the texts under its loss mask in order."""

    @F.arrow_udf(returnType=READ_BACK)
    def read(texts: pa.Array, begins: pa.Array, ends: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, begin, end, mask in zip(texts, begins, ends, masks, strict=True):
            text, mask = text.as_py(), np.append(False, np.array(mask.as_py(), bool))
            first = np.flatnonzero(~mask[:-1] & mask[1:])
            last = np.flatnonzero(mask & ~np.append(mask[1:], False)) - 1
            begin, end = begin.as_py(), end.as_py()
            trained = [unescape(text[begin[i] : end[j]]) for i, j in zip(first, last, strict=True)]
            rows.append({"turns": [{"role": r, "text": t} for r, t in parse(text)], "trained": trained})
        kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("trained", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return read(formatted, begins, ends, in_loss)
