"""Byte-pair encoding and decoding with a stored word-level vocabulary.

``encode`` gives every text the token ids of a vocabulary file in the ``tokenizers`` JSON
format whose words end in a suffix (lower case, white space dropped); ``decode`` turns
ids back into the joined token strings.

A word is merged over two contiguous arrays, its part ids and the merge rank of every two
neighbours: take the smallest rank, delete that boundary, refresh the ranks on both
sides, and stop when no pair can merge. Scanning a short array beats a heap, and nearly
all words are short; words above ``LONG_WORD`` parts merge every occurrence of the
smallest rank in one sweep instead, which gives the same parts in far fewer scans.
Each worker remembers the words that it has encoded, up to ``MAX_REMEMBERED``.

Defined results: a null or empty text, or one of white space only, has no tokens and
decodes to the empty string. Columns of the input are kept; the new one replaces a column
of the same name. The vocabulary file is read once on the driver and broadcast: its size
is fixed by the vocabulary and does not grow with the data.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_WORD = 256
MAX_REMEMBERED = 500_000
NO_MERGE = 1 << 60

# Control characters that Python's str.split treats as white space and Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: printable Latin-1 characters
    stand for themselves, the others for characters from U+0100 on, in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a stretch of text without white space to its packed int32 token ids."""

    def __init__(self, specification: str):
        super().__init__()
        spec = json.loads(specification)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._width = max(vocabulary.values()) + 1
        self._rank = {vocabulary[a] * self._width + vocabulary[b]: r for r, (a, b) in enumerate(pairs)}
        self._merged = [vocabulary[a + b] for a, b in pairs]
        self._inner = [vocabulary[s] for s in byte_symbols()]
        self._last = [vocabulary[s + suffix] for s in byte_symbols()]
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self._special = {t["content"]: array("i", [t["id"]]).tobytes() for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        ids = [self._inner[b] for b in word[:-1]] + [self._last[word[-1]]]
        rank, width = self._rank.get, self._width
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        ranks = [rank(a * width + b, NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            ids[at] = self._merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(ids[at - 1] * width + ids[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank(ids[at] * width + ids[at + 1], NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same result by sweeps: a merge only creates pairs of higher rank."""
        rank, width = self._rank.get, self._width
        while len(ids) > 1:
            best = min(rank(a * width + b, NO_MERGE) for a, b in zip(ids, ids[1:]))
            if best == NO_MERGE:
                break
            out, at, end = [], 0, len(ids) - 1
            while at <= end:
                if at < end and rank(ids[at] * width + ids[at + 1]) == best:
                    out.append(self._merged[best])
                    at += 2
                else:
                    out.append(ids[at])
                    at += 1
            ids = out
        return ids

    def _pieces(self, text: str) -> bytes:
        words = self._words.findall(text)
        if len(words) == 1 and words[0] == text:
            return array("i", self.merge(text.encode())).tobytes()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        packed = self._pieces(piece)
        if len(piece) <= LONG_WORD:
            self[piece] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens: composed, lower-cased, split into words."""
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()
        if any(c in text for c in _SEPARATORS):
            return self._pieces(text)
        return b"".join(map(self.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Packed int32 ids of a whole text."""
        if not text:
            return b""
        if "<|" not in text:
            return self._plain(text)
        return b"".join(
            self._special.get(part) or self._plain(part) for part in self._special_split.split(text) if part
        )


_encoders: dict[int, WordEncoder] = {}
_token_names: dict[int, list[str]] = {}


def _encoder(specification) -> WordEncoder:
    key = hash(specification.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(specification.value)
    return _encoders[key]


def _names(specification) -> list[str]:
    key = hash(specification.value)
    if key not in _token_names:
        spec = json.loads(specification.value)
        by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        _token_names.clear()
        _token_names[key] = [by_id.get(i, "") for i in range(max(by_id) + 1)]
    return _token_names[key]


def _broadcast_vocabulary(df: DataFrame, vocabulary: str | None):
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, text: str = "text", into: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """Add ``into``, the token ids (array of int, never null) of the whole ``text``."""
    specification = _broadcast_vocabulary(df, vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(specification)
        packed = [encoder.encode(t) for t in texts.to_pylist()]
        offsets = np.zeros(len(packed) + 1, np.int32)
        np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return df.withColumn(into, token_ids(F.col(text)))


def decode(df: DataFrame, ids: str = "token_ids", into: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add ``into``, the strings of the tokens in ``ids`` joined by one space.

    The vocabulary declares no decoder, so word ends stay visible as the vocabulary
    writes them. Null ids decode to the empty string."""
    specification = _broadcast_vocabulary(df, vocabulary)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        names = _names(specification)
        return pa.array(
            [" ".join([names[i] for i in x.values.to_numpy(zero_copy_only=False).tolist()]) if x.is_valid else "" for x in lists],
            pa.string(),
        )

    return df.withColumn(into, decoded(F.col(ids)))
