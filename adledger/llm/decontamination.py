"""Find passages of evaluation items inside documents.

The words of every item are cut into windows of ten consecutive words, and one Aho-Corasick
automaton over all windows reads each normalised document once. Words are runs of ASCII letters
and digits and of non-ASCII characters, ASCII letters in lower case. Hits are mapped back to
character offsets of the original text.

Items are an evaluation set, far smaller than the corpus. They reach the tasks in blocks of
``BLOCK_WORDS`` words; a task holds the automaton of one block at a time, so any number of items
is searched in bounded memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .expressions import parts

WINDOW_WORDS = 10
BLOCK_WORDS = 30_000

LEAKS_TYPE = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"
_LEAKS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def _normal_byte(code: int) -> int:
    char = chr(code)
    if code >= 0x80 or char.isdigit() or "a" <= char <= "z":
        return code
    return ord(char.lower()) if "A" <= char <= "Z" else 0x20


_NORMAL = bytes(_normal_byte(code) for code in range(256))


def words(text: bytes) -> list[bytes]:
    """The normalised words of UTF-8 text."""
    return text.translate(_NORMAL).split()


def windows(item: list[bytes], size: int) -> list[bytes]:
    """Each run of ``size`` words, or the whole item if it has fewer; delimited by spaces."""
    return [b" %s " % b" ".join(item[i : i + size]) for i in range(max(1, len(item) - size + 1))] if item else []


def _automaton(items: list[tuple[str | None, bytes]], size: int) -> ahocorasick.Automaton:
    holders: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in items:
        for window in windows(words(text), size):
            holders[window].update([] if item_id is None else [item_id])
    found = ahocorasick.Automaton()
    for window, ids in holders.items():
        found.add_word(window.decode("latin-1"), (len(window), frozenset(ids)))
    found.make_automaton()
    return found


def _char_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets in the original text of each unbroken run of hit words."""
    in_word = np.frombuffer(text.translate(_NORMAL), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    chars = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [{"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in zip(runs[::2], runs[1::2])]


class _Scan:
    """What the blocks of items have found so far in one document."""

    def __init__(self, text: bytes | None):
        self.text = text or b""
        found = words(self.text)
        self.n_words = len(found)
        self.joined = b" %s " % b" ".join(found)
        self.hit: np.ndarray | None = None
        self.items: set[str] = set()

    def search(self, automaton: ahocorasick.Automaton) -> None:
        matches = list(automaton.iter(self.joined.decode("latin-1")))
        if not matches:
            return
        spaces = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == 0x20)
        last = np.array([end for end, _ in matches])
        first = last + 1 - np.array([length for _, (length, _) in matches])
        change = np.zeros(len(spaces), np.int64)
        np.add.at(change, np.searchsorted(spaces, first), 1)
        np.add.at(change, np.searchsorted(spaces, last), -1)
        hit = np.cumsum(change)[: self.n_words] > 0
        self.hit = hit if self.hit is None else self.hit | hit
        self.items.update(*{ids for _, (_, ids) in matches})

    def result(self) -> dict:
        hit = self.hit
        return {
            "n_words": self.n_words,
            "n_hit": 0 if hit is None else int(hit.sum()),
            "items": sorted(self.items),
            "spans": [] if hit is None else _char_spans(self.text, hit),
        }


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> list:
    """The items broadcast in blocks of bounded size, read one partition at a time."""
    context, blocks, block, held = items.sparkSession.sparkContext, [], [], 0
    for item_id, text in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        n = len(words(bytes(text or b"")))
        if n:
            block.append((item_id, bytes(text)))
            held += n
        if held >= BLOCK_WORDS:
            blocks.append(context.broadcast(block))
            block, held = [], 0
    return [*blocks, context.broadcast(block)] if block or not blocks else blocks


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    output: str = "leaks",
) -> DataFrame:
    """``docs`` with a column ``output`` that tells which items occur in each text, and where.

    Its fields: ``n_words``, ``n_hit`` (words inside any window), ``items`` (ids as sorted strings,
    each once) and ``spans`` (character offsets of the hit passages). A null or empty text has no
    words and no hits, and an item without words is in no document. Words of an item without id
    count as hits, but no id is listed. Repeated rows are judged alike; a column already named
    ``output`` is replaced.
    """
    blocks = _item_blocks(items, item_id_col, item_text_col)

    @F.arrow_udf(LEAKS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        only = _automaton(blocks[0].value, window) if len(blocks) == 1 else None
        for texts in batches:
            texts = texts.cast(pa.binary())
            found = [pa.array([], _LEAKS_ARROW)]
            # Building an automaton costs more than holding a batch of texts, so only a single one is used part by part.
            for part in parts(texts) if only is not None else [texts.to_pylist()]:
                scans = [_Scan(text) for text in part]
                for block in blocks:
                    automaton = _automaton(block.value, window) if only is None else only
                    if len(automaton):
                        for scan in scans:
                            scan.search(automaton)
                found.append(pa.array([scan.result() for scan in scans], _LEAKS_ARROW))
            yield pa.concat_arrays(found)

    # Nondeterministic only in name: a filter on the result must not run the search twice.
    return docs.withColumn(output, search.asNondeterministic()(F.col(text_col)))


def drop_leaking(docs: DataFrame, items: DataFrame, **columns: str) -> DataFrame:
    """``docs`` without the documents that hold a passage of any item; other rows are unchanged."""
    found = "__leaks"
    return find_leaks(docs, items, output=found, **columns).where(F.col(f"{found}.n_hit") == 0).drop(found)
