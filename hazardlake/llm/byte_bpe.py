"""Byte-level BPE encoding and decoding with sentencepiece.

A rank file (one base64 token and its rank per line) is serialised as a sentencepiece BPE model: every byte of
a token becomes one letter, a token's score is its negative rank, and normalisation is the identity. Merging
the best-scored pair first is then merging the lowest rank first. Texts are cut into pre-tokens by the
vocabulary's split pattern, and each pre-token is encoded on its own. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# How texts split into pre-tokens for the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words whose ids a worker keeps before it starts anew, and texts that it encodes at a time.
CACHE_SIZE = 400_000
BLOCK_TEXTS = 50

# Bytes become the letters from U+0100 on: none is a blank or has a meaning for sentencepiece.
_LETTERS = {b: chr(0x100 + b) for b in range(256)}


@dataclass(frozen=True)
class Vocabulary:
    """A serialised sentencepiece model whose piece ids are the ranks, and the split pattern that goes with it."""

    model: bytes
    pattern: str = SPLIT_PATTERN


def _field(number: int, value) -> bytes:
    """One protocol-buffer field: text or bytes, a float, or a whole number."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out) + bytes([n])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_vocabulary(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """The ranks as a sentencepiece model. They must run from 0 without a gap; the id after the last is unknown."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without a gap")
    pieces = [_field(1, _field(1, "".join(map(_LETTERS.get, t))) + _field(2, float(-rank)) + _field(3, 1))
              for rank, t in enumerate(tokens)]
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens)))
    normalizer = _field(3, _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return Vocabulary(b"".join(pieces) + unknown + trainer + normalizer, pattern)


def load_vocabulary(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> Vocabulary:
    """The vocabulary in a folder of rank files, by default the one that ``TOKENIZER_DIR`` names."""
    return build_vocabulary(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)))


class _Encoder:
    """Encodes texts by what stands between their spaces, and remembers the ids of each such word.

    No pre-token goes on over a space that follows something else than a blank, so a word and the space before it
    can be encoded on their own. A text with a blank before a space is split by the pattern as a whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        self.split = regex.compile(vocabulary.pattern).findall
        self.blank_run = re.compile(r"\s ").search
        letters = {letter: b for b, letter in _LETTERS.items()}
        names = self.pieces.id_to_piece(list(range(self.pieces.get_piece_size() - 1)))
        tokens = [bytes(map(letters.get, name)) for name in names]
        self.gap, self.end = map(tokens.index, (b"\xff", b"\xfe"))
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.length = np.array(list(map(len, tokens)))
        self.start = self.length.cumsum() - self.length
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text, split by the pattern; the model is called once for all.

        The bytes FF and FE, which no UTF-8 text holds and no longer token contains, part pre-tokens and texts.
        """
        parted = "\udcfe".join(["\udcff".join(self.split(t)) for t in texts]).encode(errors="surrogateescape")
        letters = (np.frombuffer(parted, np.uint8).astype("<u2") + 0x100).tobytes().decode("utf-16-le")
        ids = np.array(self.pieces.encode(letters), "<u4")
        ids = ids[ids != self.gap]
        ends = np.flatnonzero(ids == self.end)
        packed = ids.tobytes()
        return [packed[lo:hi] for lo, hi in zip([0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(packed)])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        spaced = [[t or ""] if not t or self.blank_run(t) else t.split(" ") for t in texts]
        first = self._ids([words.pop(0) for words in spaced])
        if len(self.words) > CACHE_SIZE:
            self.words = {}
        new = list(set().union(*spaced).difference(self.words))
        self.words.update(zip(new, self._ids([" " + w for w in new])))
        return [start + b"".join(map(self.words.__getitem__, words)) for start, words in zip(first, spaced)]

    def decode(self, packed: bytes | None) -> bytes:
        ids = np.frombuffer(packed or b"", "<u4")
        length = self.length[ids]
        # Each byte's place among the bytes of all tokens: its token's start, and how far it is into the token.
        shift = self.start[ids] - (length.cumsum() - length)
        return self.token_bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


@lru_cache(maxsize=2)
def _encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """The ids of a whole text as little-endian unsigned 32-bit numbers, packed; empty for a null or empty text.

    Special tokens are not recognised: their strings are ordinary text.
    """
    @F.pandas_udf("binary")
    def encode_texts(texts: pd.Series) -> pd.Series:
        encoder, texts = _encoder(vocabulary), texts.tolist()
        return pd.Series([ids for lo in range(0, len(texts), BLOCK_TEXTS) for ids in encoder.encode(texts[lo:lo + BLOCK_TEXTS])],
                         dtype="object")

    return encode_texts(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that packed ids stand for: the UTF-8 text that was encoded."""
    @F.pandas_udf("binary")
    def decode_ids(packed: pd.Series) -> pd.Series:
        return packed.map(_encoder(vocabulary).decode)

    return decode_ids(ids)
