"""Token counts by a byte-level BPE vocabulary compiled into finite-state transducers.

Two deterministic machines annotate their transitions:

* ``SplitMachine`` reads character classes and marks where a new word starts. It has a
  dozen states, so a chunk of text is a map from start state to end state. All chunks
  are read side by side, their maps are composed by a parallel prefix scan, and with
  every chunk's start state known a second reading gives the marks.
* ``MergeMachine`` reads the bytes of one word; each transition says by how many tokens
  the count changes. Its states are compiled when a text first reaches them.
"""

from __future__ import annotations

import functools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from basketry.llm.batches import text_blocks

END, SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, LETTER_STMD, LETTER_RV, LETTER_L, LETTER_E = range(11)
LETTERS = {LETTER, LETTER_STMD, LETTER_RV, LETTER_L, LETTER_E}
#: The letters that can follow an apostrophe in a contraction: 's 't 'm 'd 're 've 'll.
CONTRACTED = {LETTER_STMD: "stmd", LETTER_RV: "rv", LETTER_L: "l", LETTER_E: "e"}
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AT_QUOTE, QUOTE_RV, QUOTE_L, ONE_SPACE, ONE_BLANK, ENDS_SPACE, ENDS_BLANK = range(11)
#: Marks on a transition: a word starts at the character read, or at the one before it.
HERE, BEFORE = 1, 2
CHUNK = 256
#: Stand for the end of a text and for a special token; neither can occur in valid text.
TEXT_END, SPECIAL = "\ud800", "\ud801"
#: Words and states that a worker keeps before it compiles afresh.
KEPT_WORDS, KEPT_STATES = 400_000, 250_000


def split_rule(state: int, read: int) -> tuple[int, int]:
    """Next state and marks of the word splitter.

    A word is a contraction, or a run of letters, of numbers or of other marks with at
    most one space before it, or white space; white space leaves its last character to
    the word that follows.
    """
    opening = {END: FRESH, SPACE: ONE_SPACE, BLANK: ONE_BLANK, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, QUOTE: AT_QUOTE}
    opened = opening.get(read, IN_LETTERS)
    run = {QUOTE: IN_OTHERS}.get(read, opened)
    if state in (IN_LETTERS, IN_NUMBERS, IN_OTHERS) and run == state:
        return state, 0
    if state in (ONE_SPACE, ONE_BLANK, ENDS_SPACE, ENDS_BLANK):
        if read in (SPACE, BLANK):
            return (ENDS_SPACE if read == SPACE else ENDS_BLANK), 0
        if read != END and state == ONE_SPACE:
            return run, 0
        if read != END and state == ENDS_SPACE:
            return run, BEFORE
        if read != END and state == ENDS_BLANK:
            return opened, BEFORE | HERE
    if state == AT_QUOTE:
        if read == LETTER_STMD:
            return FRESH, 0
        if read in (LETTER_RV, LETTER_L):
            return (QUOTE_RV if read == LETTER_RV else QUOTE_L), 0
        if read in (OTHER, QUOTE):
            return IN_OTHERS, 0
    if state in (QUOTE_RV, QUOTE_L):
        if read == (LETTER_E if state == QUOTE_RV else LETTER_L):
            return FRESH, 0
        return (IN_LETTERS, BEFORE) if read in LETTERS else (opened, BEFORE | HERE)
    return opened, HERE


class SplitMachine:
    """Marks word starts in a batch of texts, as the tokenizer library splits them."""

    def __init__(self):
        rules = np.array([[split_rule(s, c) for c in range(11)] for s in range(11)])
        self.next, self.marks = rules[..., 0].astype(np.uint8).ravel() * np.uint8(11), rules[..., 1].astype(np.uint8).ravel()
        self.classes = np.full(0x110000, 255, np.uint8)
        self.classes[[ord(TEXT_END), ord(SPECIAL)]] = END
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def class_of(self, char: str) -> int:
        """The class of a character, asked of the library so that Unicode versions agree."""
        for kind, letters in CONTRACTED.items():
            if char in letters:
                return kind
        if char in " '":
            return SPACE if char == " " else QUOTE
        joins = (kind for before, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)) if len(self.splitter.pre_tokenize_str(before + char)) == 1)
        return next(joins, BLANK)

    def starts(self, text: str) -> np.ndarray:
        """Positions at which words start; text ends and special tokens are words of their own."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        read = self.classes[codes]
        for code in np.unique(codes[read == 255]):
            self.classes[code] = self.class_of(chr(code))
        chunks = -(-len(codes) // CHUNK)
        columns = np.zeros(chunks * CHUNK, np.uint8)
        columns[: len(codes)] = self.classes[codes]
        columns = np.ascontiguousarray(columns.reshape(chunks, CHUNK).T)

        maps = np.repeat(np.arange(11, dtype=np.uint8)[:, None] * np.uint8(11), chunks, axis=1)
        for column in columns:
            maps = self.next[maps + column]
        step = 1
        while step < chunks:  # afterwards maps[:, i] leads from the first chunk's start to the end of chunk i
            maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step] // 11, axis=0)
            step *= 2

        state = np.append(np.uint8(FRESH), maps[FRESH, :-1])
        marks = np.empty_like(columns)
        for i, column in enumerate(columns):
            state = state + column
            marks[i] = self.marks[state]
            state = self.next[state]
        marks = marks.T.ravel()
        return np.flatnonzero((marks[: len(codes)] & HERE) | (np.append(marks[1:], 0)[: len(codes)] & BEFORE))


def byte_letters() -> list[str]:
    """The printable letter by which vocabulary files write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class MergeMachine:
    """Counts the tokens of a word from left to right.

    A split into tokens is the one BPE makes exactly if no merge crosses the border of
    any two neighbours. So the last token of a prefix follows from the tokens that end
    where it could start. A state holds these open starts: how much of a token was read
    since, the last token before it, and the count there against the count now.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}
        made = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(merges)}
        letters = byte_letters()
        # Each token's symbols at its left and right edge: the symbol, when it is formed, when it is taken up.
        self.left = {vocabulary[x]: [(vocabulary[x], -1, len(merges))] for x in letters}
        self.right = dict(self.left)
        byte = {x: i for i, x in enumerate(letters)}
        self.child: dict[int, int] = {}
        self.token: dict[int, int] = {}
        self.inner = {0}
        names = {i: x for x, i in vocabulary.items()}
        for token in [*self.left, *sorted(made, key=lambda t: self.rank[made[t]])]:
            if token in made:
                a, b = made[token]
                now = self.rank[a, b]
                if a not in self.left or b not in self.left or self.crossed(a, b, now):
                    continue  # other merges come first, so this token never appears
                def cut(edge):
                    return [(symbol, formed, min(taken, now)) for symbol, formed, taken in edge]

                self.left[token] = [*cut(self.left[a]), (token, now, len(merges))]
                self.right[token] = [*cut(self.right[b]), (token, now, len(merges))]
            node = 0
            for letter in names[token]:
                self.inner.add(node)
                node = self.child.setdefault(node << 8 | byte[letter], len(self.child) + 1)
            self.token[node] = token
        self.fits: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def crossed(self, a: int, b: int, before: int) -> bool:
        """Whether some merge joins the end of token a with the start of b earlier than ``before``."""
        for x, x_from, x_to in self.right[a]:
            for y, y_from, y_to in self.left[b]:
                if max(x_from, y_from) < min(x_to, y_to):
                    at = self.rank.get((x, y), before)
                    if at < before and at < x_to and at <= y_to:
                        return True
        return False

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and change of the count for one more byte."""
        now, opened = None, []
        for node, last, count in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token.get(node)
            if now is None and token is not None:
                if (fits := last < 0 or self.fits.get((last, token))) is None:
                    fits = self.fits[last, token] = not self.crossed(last, token, len(self.rank))
                if fits:
                    now = (token, count + 1)
            if node in self.inner:
                opened.append((node, last, count))
        token, change = now
        key = (*((node, last, count - change) for node, last, count in opened), (0, token, 0))
        if (number := self.numbers.get(key)) is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        self.steps[state << 8 | byte] = number, change
        return number, change

    def count(self, word: str) -> int:
        if len(self.states) > KEPT_STATES:
            self.forget()
            self.fits.clear()
        state = total = 0
        steps = self.steps
        for byte in word.encode():
            state, change = steps.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total


class TokenCounter(dict):
    """Counts per word, and per text by :meth:`count_texts`."""

    def __init__(self, definition: bytes):
        super().__init__()
        spec = json.loads(definition)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        plain = not spec["normalizer"] and splitter.get("type") == "ByteLevel" and not splitter["add_prefix_space"] and splitter.get("use_regex", True)
        if not plain or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE definitions can be compiled")
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in spec["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings can't be compiled")
        self.special = re.compile("|".join(re.escape(x["content"]) for x in spec["added_tokens"]) or "(?!)")
        merges = [tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        self.merger, self.splitter = MergeMachine(model["vocab"], merges), SplitMachine()
        self.update({TEXT_END: 0, SPECIAL: 1})

    def __missing__(self, word: str) -> int:
        count = self[word] = self.merger.count(word)
        return count

    def count_texts(self, texts: list[str]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
            self.update({TEXT_END: 0, SPECIAL: 1})
        text = "".join(self.special.sub(SPECIAL, x) + TEXT_END for x in texts)
        starts = self.splitter.starts(text)
        edges = starts.tolist()
        words = map(text.__getitem__, map(slice, edges, [*edges[1:], len(text)]))
        counts = np.cumsum(np.fromiter(map(self.__getitem__, words), np.int64, len(edges)))
        ends = np.cumsum([len(x) + 1 for x in texts]) - 1
        if self.special.search("".join(texts)):
            ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) == ord(TEXT_END))
        return np.diff(counts[np.searchsorted(starts, ends)], prepend=0)


@functools.lru_cache(maxsize=2)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(texts: DataFrame, tokenizer_path: str | Path, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add column ``into``: how many tokens the byte-level BPE vocabulary makes of the text.

    The counts are those of the tokenizers library without added tokens; special strings
    inside a text count as one token. Null and empty texts count 0. A column that is
    already named ``into`` is replaced. The vocabulary file is read once by the driver.
    """
    definition = texts.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    @F.arrow_udf(returnType="long")
    def count(column: pa.Array) -> pa.Array:
        blocks = [_counter(definition.value).count_texts(block) for block in text_blocks(column)]
        return pa.array(np.concatenate(blocks) if blocks else [], pa.int64())

    return texts.withColumn(into, count(F.col(text)))
