"""Encode texts to byte-pair tokens and decode them.

Text is split by the tokenizer's pattern, and each piece is merged on its own. A piece that stays
unsplit over a long stretch is encoded in halves, in parallel, down to short parts. Two neighbouring
parts are joined by encoding a window around the join anew, which grows until its first token equals
the left part's and its last token the right part's; then all neighbours in the joined sequence are
as the whole piece has them. Tokens are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from .expressions import parts

TOKENIZER_FILE = "byte_bpe_50k.json"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run without a change between space and other characters counts as long from here on.
LONG_RUN = 8192
_PART_BYTES = 4096


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Codec:
    """A byte-level BPE tokenizer read from the text of its JSON file."""

    def __init__(self, definition: str):
        parsed, alphabet = json.loads(definition), _byte_alphabet()
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in self.special}
        self._core = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self._long_run = re.compile(rf"\s{{{LONG_RUN}}}|\S{{{LONG_RUN}}}")
        self._split_special = re.compile(f"({'|'.join(map(re.escape, self.special))})") if self.special else None
        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)

    @cached_property
    def _threads(self) -> ThreadPoolExecutor:
        return ThreadPoolExecutor(2)

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_RUN or not self._long_run.search(text):
            return self._core.encode_to_numpy(text, allowed_special="all")
        tokens: list[int] = []
        for part in self._split_special.split(text) if self._split_special else [text]:
            if part in self.special:
                tokens.append(self.special[part])
                continue
            for _, (start, end) in self._splitter.pre_tokenize_str(part):
                tokens += self.encode_piece(part[start:end].encode())
        return np.array(tokens, np.uint32)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of a piece that the pattern doesn't split."""
        if len(piece) <= _PART_BYTES:
            return self._core._encode_single_piece(piece)
        parts = [piece[i : i + _PART_BYTES] for i in range(0, len(piece), _PART_BYTES)]
        level = list(self._threads.map(self._core._encode_single_piece, parts))
        while len(level) > 1:
            odd = level[len(level) // 2 * 2 :]
            level = [*self._threads.map(self._join, level[::2], level[1::2]), *odd]
        return level[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = 4
        while True:
            before, after = left[-size:], right[:size]
            window = self._core._encode_single_piece(self._core.decode_bytes(before + after))
            if (len(left) <= size or window[0] == before[0]) and (len(right) <= size or window[-1] == after[-1]):
                return left[:-size] + window + right[size:]
            size *= 2

    def decode(self, tokens: bytes) -> str:
        return self._core.decode(np.frombuffer(tokens, "<u4").tolist())


@lru_cache(1)
def _codec(definition: str) -> Codec:
    """The codec of this Python worker, which serves many tasks."""
    return Codec(definition)


def _convert(values: pa.Array, one: Callable, kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([pa.array([], kind), *(pa.array([one(value) for value in part], kind) for part in parts(values))])


class Tokenizer:
    """Column functions of one tokenizer. The file is read once on the driver and sent to the tasks."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or tokenizer_path(), encoding="utf-8") as file:
            parsed = json.load(file)
        needed = {"added_tokens": parsed["added_tokens"], "model": {"vocab": parsed["model"]["vocab"]}}
        self._definition = spark.sparkContext.broadcast(json.dumps(needed))

    def encode(self, text: Column) -> Column:
        """Packed tokens of a text; special tokens written in it count as such. A null text has none."""
        definition = self._definition

        @F.arrow_udf("binary")
        def run(texts: pa.Array) -> pa.Array:
            codec = _codec(definition.value)
            return _convert(texts, lambda text: codec.encode(text or "").astype("<u4").tobytes(), pa.binary())

        # Nondeterministic only in name, so that no plan encodes a text twice.
        return run.asNondeterministic()(text)

    def decode(self, tokens: Column) -> Column:
        """The text of packed tokens, special ones included; bytes that are no UTF-8 become U+FFFD."""
        definition = self._definition

        @F.arrow_udf("string")
        def run(packed: pa.Array) -> pa.Array:
            codec = _codec(definition.value)
            return _convert(packed, lambda tokens: codec.decode(tokens or b""), pa.string())

        return run.asNondeterministic()(tokens)


def count_tokens(tokens: Column) -> Column:
    return (F.octet_length(tokens) / 4).cast("long")
