"""Counting word-piece tokens without building them.

Greedy longest-match word pieces are found in one pass over a word: the vocabulary is a trie, and a node
without a next letter pops the pieces matched so far and follows its failure link to the node for the letters
left over. Only how many pieces a node pops is stored, so a word costs one step per letter and no strings.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlake.llm.byte_bpe import read_ranks

# Words and single marks; blanks separate them.
SPLIT_PATTERN = r"\w+|[^\w\s]"
CONTINUES = "##"
CACHE_SIZE = 500_000


def load_pieces(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> tuple[str, ...]:
    """Word pieces from a rank file: a token after a blank starts a word, any other continues one.

    Every letter of the vocabulary may also do either, so that words in its scripts are never unknown.
    """
    starts, inner = set(), set()
    for token in read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)):
        try:
            text = token.decode()
        except UnicodeDecodeError:
            continue  # part of a letter
        word = text.removeprefix(" ")
        if re.fullmatch(SPLIT_PATTERN, word):
            (inner if word == text else starts).add(word)
    letters = {c for word in starts | inner for c in word}
    return tuple(sorted(starts | letters) + sorted(CONTINUES + w for w in inner | letters))


class PieceCounter(dict):
    """Word to its number of pieces. A word with a part that no piece covers is one unknown token."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        # Node 0 starts a word, node 1 continues it.
        self.next: list[dict[str, int]] = [{}, {}]
        whole = [False, False]
        for piece in pieces:
            node, letters = (1, piece[len(CONTINUES):]) if piece.startswith(CONTINUES) and piece != CONTINUES else (0, piece)
            for c in letters:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][c]
            whole[node] = True
        self.fail: list[int | None] = [None] * len(self.next)
        self.pops = [0] * len(self.next)
        self._link(whole)

    def _link(self, whole: list[bool]) -> None:
        """Failure links and popped counts, parents before children."""
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.fail[node], self.pops[node] = 1, 1
                    continue
                state, popped = self.fail[parent], self.pops[parent]
                while state is not None and c not in self.next[state]:
                    popped += self.pops[state]
                    state = self.fail[state]
                if state is not None:
                    self.fail[node], self.pops[node] = self.next[state][c], popped

    def count(self, word: str) -> int:
        node, n = 0, 0
        for c in word:
            while c not in self.next[node]:
                if self.fail[node] is None:
                    return 1
                n += self.pops[node]
                node = self.fail[node]
            node = self.next[node][c]
        while node != 1:
            if self.fail[node] is None:
                return 1
            n += self.pops[node]
            node = self.fail[node]
        return n

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= 64:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[word] = n
        return n


@lru_cache(maxsize=2)
def _counter(pieces: tuple[str, ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_tokens(text: Column, pieces: tuple[str, ...]) -> Column:
    """The number of word-piece tokens of a whole text; 0 for a null or empty one."""
    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        counter, split = _counter(pieces), re.compile(SPLIT_PATTERN).findall
        return texts.map(lambda t: sum(map(counter.__getitem__, split(t or "")))).astype("int64")

    return counts(text)
