"""Token counts from a compiled finite-state transducer.

A byte-level merge tokenizer splits a text into words, and the ids of a word's prefix
follow from those of shorter prefixes: the last token is the one vocabulary entry that
ends there and that the merges leave apart from the token before it. Which entries can
still end later depends only on where they started and which token ended there. That is
a finite state, so the tokenizer compiles into a deterministic transducer over bytes whose
transitions carry the change in the number of tokens. States are built when first reached.

A chunk of text maps the state at its start to a state and a count at its end. White
space after a word resets the transducer, as does a letter after an ideographic stop, so that
a chunk's map needs only its bytes before the first reset, the count between resets and the
bytes after the last. Such maps compose associatively: those of a long text's chunks are joined
two by two, in as many rounds as it takes to halve their number down to one. A stretch without
any reset, such as one endless word, keeps its bytes until a neighbour ends it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.exact_dedup import blocks
from zonecast.llm.rows import in_files, row_key, staged, text_or_empty
from zonecast.llm.workers import with_package

CHUNK_BYTES = 262_144
TOKEN_LIMIT = 512
MOST_STATES = 150_000
MOST_PIECES = 400_000
# The tokenizer's own pattern for words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Where a word is sure to end, whatever lies around: white space after a character that is seen
# whole and is none itself, or an ideograph after an ideographic comma or stop.
RESET = re.compile(
    rb"(?=[\t-\r \xe5-\xe8])(?:(?=[\t-\r ])(?:(?<=[!-~])|(?<=[\xc3-\xdf][\x80-\xbf])|(?<=[\xe0\xe4-\xef][\x80-\xbf]{2})"
    rb"|(?<=\xe1[\xa1-\xbf][\x80-\xbf])|(?<=\xe3[\x81-\xbf][\x80-\xbf])|(?<=[\xf0-\xf4][\x80-\xbf]{3}))"
    rb"|(?=[\xe5-\xe8])(?:(?<=\xe3\x80[\x81\x82])|(?<=\xef\xbc\x8c)))"
)
NEVER = 1 << 60


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Counts tokens of words byte by byte; state 0 is the start of a word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary, letters = data["model"]["vocab"], byte_of_letter()
        self.special = [t["content"] for t in data["added_tokens"]]
        self.merge_of_pair: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for n, pair in enumerate(data["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocabulary[left], vocabulary[right]
            self.merge_of_pair[a, b] = n
            self.made[vocabulary[left + right]] = (n, a, b)
        # A tree of all tokens by their bytes: child of (node, byte), and the token at a node.
        self.child: dict[int, int] = {}
        self.token, self.grows = [-1], [True]
        for text, token in vocabulary.items():
            if text in self.special:
                continue
            node = 0
            for letter in text:
                self.grows[node] = True
                at = node << 8 | letters[letter]
                if at not in self.child:
                    self.child[at] = len(self.token)
                    self.token.append(-1)
                    self.grows.append(False)
                node = self.child[at]
            self.token[node] = token
        self._clear()

    def _clear(self) -> None:
        start = (-1, ())
        self.states, self.number, self.steps = [start], {start: 0}, [{}]

    @lru_cache(maxsize=MOST_STATES)
    def apart(self, left: int, right: int) -> bool:
        """Whether the merges keep two neighbouring tokens apart.

        Goes back in time from the finished tokens, undoing the later merge of the two parts
        that touch, and looks for a merge across the border that would have come first.
        """
        left_until = right_until = NEVER
        while True:
            across = self.merge_of_pair.get((left, right))
            # Equal pairs merge from left to right.
            if across is not None and across < left_until and across <= right_until:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if not a and not b:
                return True
            if a and (not b or a[0] > b[0]):
                left_until, left = a[0], a[2]
            else:
                right_until, right = b[0], b[1]

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and the change in the number of tokens, after one more byte."""
        last, open_starts = self.states[state]
        moved, change, token = [], 0, -1
        for node, before, count in (*open_starts, (0, last, 0)):
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            ends = self.token[node]
            if token < 0 <= ends and (before < 0 or self.apart(before, ends)):
                token, change = ends, count + 1
            if self.grows[node]:
                moved.append((node, before, count))
        then = (token, tuple((node, before, count - change) for node, before, count in moved))
        number = self.number.get(then)
        if number is None:
            number = self.number[then] = len(self.states)
            self.states.append(then)
            self.steps.append({})
        self.steps[state][byte] = number, change
        return number, change

    def count_word(self, word: bytes) -> int:
        if len(self.states) > MOST_STATES:
            self._clear()
        state = total = 0
        for byte in word:
            state, change = self.steps[state].get(byte) or self.step(state, byte)
            total += change
        return total


class Counter(dict):
    """Token counts of text pieces that start where white space follows a word, or at a text's start."""

    def __init__(self, path: str):
        self.transducer = Transducer(path)
        special = "|".join(map(re.escape, self.transducer.special))
        self.special = re.compile(f"({special})") if special else None

    def __missing__(self, piece: bytes) -> int:
        text = piece.decode(errors="replace")
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) // 2 + sum(self.transducer.count_word(w.encode()) for part in parts[::2] for w in WORDS.findall(part))
        if len(self) < MOST_PIECES:
            self[piece] = total
        return total

    def count(self, data: bytes) -> int:
        return sum(map(self.__getitem__, RESET.split(data))) if data else 0

    def chunk_map(self, data: bytes) -> tuple[bytes, int | None, bytes]:
        """Bytes before the first reset, tokens up to the last (None if there is no reset), bytes after it."""
        first, *middle = RESET.split(data)
        return (first, sum(map(self.__getitem__, middle[:-1])), middle[-1]) if middle else (first, None, b"")

    def compose(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks together."""
        between = a[2] + b[0] if a[1] is not None else b""
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if a[1] is None:
            head = self.chunk_map(a[0] + b[0])
            return (head[0], b[1], b[2]) if head[1] is None else (head[0], head[1] + self[head[2]] + b[1], b[2])
        joined = self.chunk_map(between)
        if b[1] is None:
            return (a[0], a[1], between) if joined[1] is None else (a[0], a[1] + self[joined[0]] + joined[1], joined[2])
        return a[0], a[1] + self.count(between) + b[1], b[2]


@cache
def counter(path: str) -> Counter:
    """One counter per Python worker, kept between tasks."""
    return Counter(path)


def _maps(path: str):
    def maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = counter(path)
        for batch in batches:
            out = [
                (row, at, n, None, counts.count(data), None) if n == 1 else (row, at, n, *counts.chunk_map(data))
                for row, at, n, data in zip(batch["row"], batch["at"], batch["chunks"], batch["data"])
            ]
            yield pd.DataFrame(out, columns=["row", "at", "chunks", "head", "count", "tail"]).astype({"count": "Int64"})

    return maps


def _composed(path: str):
    """The map of each two neighbours; the last pair of a text gives its number of tokens."""

    def part(side: dict) -> tuple[bytes, int | None, bytes]:
        return side["head"], None if pd.isna(side["count"]) else int(side["count"]), side["tail"]

    def composed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = counter(path)
        for batch in batches:
            out = []
            for row, at, n, left, right in zip(batch["row"], batch["at"], batch["chunks"], batch["left"], batch["right"]):
                both = part(left) if right is None else counts.compose(part(left), part(right))
                if n == 1:
                    both = None, counts.count(both[0]) + (both[1] or 0) + counts.count(both[2]), None
                out.append((row, at, n, *both))
            yield pd.DataFrame(out, columns=["row", "at", "chunks", "head", "count", "tail"]).astype({"count": "Int64"})

    return composed


def _halved(maps: DataFrame, tokenizer: str) -> DataFrame:
    """One round of the scan: chunks 2i and 2i + 1 of each text become its chunk i."""
    side = F.struct("head", "count", "tail")
    pairs = maps.groupBy("row", F.expr("at div 2").cast("int").alias("at"), F.expr("(chunks + 1) div 2").cast("int").alias("chunks")).agg(
        F.first(F.when(F.col("at") % 2 == 0, side), ignorenulls=True).alias("left"),
        F.first(F.when(F.col("at") % 2 == 1, side), ignorenulls=True).alias("right"),
    )
    return pairs.mapInPandas(_composed(tokenizer), maps.schema)


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", limit: int = TOKEN_LIMIT, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes, n_tokens and over_limit.

    Counts equal those of the byte-level tokenizer file without added special tokens. A null
    text counts as empty; repeated rows and ids are counted row by row.
    """
    docs = in_files(docs)
    rows = docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("data"))
    parts = rows.select("row", blocks(F.col("data"), chunk_bytes).alias("parts"))
    chunks = parts.select("row", F.size("parts").alias("chunks"), F.posexplode("parts").alias("at", "data"))
    schema = "row long, at int, chunks int, head binary, count long, tail binary"
    maps = staged(with_package(chunks).mapInPandas(_maps(tokenizer), schema), "token-counts")
    counts = maps.where("chunks = 1").select("row", "count")
    while not (maps := maps.where("chunks > 1")).isEmpty():
        maps = staged(_halved(maps, tokenizer), "token-counts")
        counts = counts.unionByName(maps.where("chunks = 1").select("row", "count"))
    sizes = rows.select("row", "doc_id", F.octet_length("data").cast("long").alias("n_bytes"))
    return sizes.join(counts, "row").select("doc_id", "n_bytes", F.col("count").alias("n_tokens"), (F.col("count") > limit).alias("over_limit"))
