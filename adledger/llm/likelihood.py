"""Score texts by a language model that mixes bit predictions of several contexts.

Words are written in a binary code: frequent words have codes of their own, and others share the code
of their last two bytes. For each bit, the previous word and the two previous words look up hashed
tables of how often that bit was set in training, beside the bit's overall frequency. The three
predictions are weighted in the logistic domain. A gate picks the weights by how much evidence the
contexts have, and the weights go on learning with every bit of a text. Inside a shared code, a word
has its share of the training tokens. Words that training lacks are spelled besides, by how often the
distinct training words have each byte.

Counts, tables and the weights to start from are learned from all training texts. What every task holds
is bounded: ``VOCABULARY`` frequent words and tables of ``SLOTS`` entries for each context. Counts of
other words are joined. For the weights, tasks count how often each combination of rounded predictions
comes with a set bit, so no texts are gathered.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .expressions import parts

VOCABULARY = 1 << 17
OWN_CODES = 1536
SUFFIXES = 128
SLOT_BITS = 17
SLOTS = 1 << SLOT_BITS
END = b""
_CONTEXTS = 3
_GATES = 9
# Predictions are rounded to these steps in the logistic domain where the weights to start from are fitted.
_LEVELS = 32
_STEP = 0.75
_HASH = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_RATE = 0.02
_LANE = 512  # bits over which weights adapt before they start anew
_CHUNK_TOKENS = 1 << 16
_FLUSH_WORDS = 1 << 18


def tokens(text: bytes | None) -> list[bytes]:
    """Words between white space, ASCII letters in lower case, and the end of the text."""
    return [*(text or b"").lower().split(), END]


def suffix_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % SUFFIXES


def count_tokens(texts: DataFrame) -> DataFrame:
    """(``token``, ``n``) over the column ``text``; each task sums up what it has read before it sends it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for text in (text for batch in batches for part in parts(batch.column(0).cast(pa.binary())) for text in part):
            counts.update(tokens(text))
            if len(counts) >= _FLUSH_WORDS:
                yield from send(counts)
        yield from send(counts)

    def send(counts: Counter[bytes]) -> Iterator[pa.RecordBatch]:
        items = iter(counts.items())
        while part := list(islice(items, 1 << 16)):
            words, n = zip(*part)
            yield pa.record_batch({"token": pa.array(words, pa.binary()), "n": pa.array(n, pa.int64())})
        counts.clear()

    return texts.select("text").mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def binary_code(weights: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """An optimal prefix code: for each symbol the nodes from the root down and the bit taken at each."""
    heap = [(int(weight), symbol, (symbol,)) for symbol, weight in enumerate(weights)]
    heapq.heapify(heap)
    nodes: list[list[int]] = [[] for _ in weights]
    bits: list[list[int]] = [[] for _ in weights]
    for node in range(len(weights) - 1):
        pair = [heapq.heappop(heap) for _ in range(2)]
        for bit, (_, _, members) in enumerate(pair):
            for symbol in members:
                nodes[symbol].append(node)
                bits[symbol].append(bit)
        heapq.heappush(heap, (pair[0][0] + pair[1][0], len(weights) + node, pair[0][2] + pair[1][2]))
    return [(path[::-1], taken[::-1]) for path, taken in zip(nodes, bits)]


@dataclass
class _Coded:
    """The bits of a run of texts: where they are looked up, their values, and how many each text has."""

    slots: np.ndarray
    bits: np.ndarray
    lengths: np.ndarray


class Model:
    """What every task holds: frequent words with counts, their codes, context tables and mixing weights."""

    def __init__(self, words: list[bytes], counts: np.ndarray, classes: np.ndarray, total: int, distinct: int):
        self.place = {word: i for i, word in enumerate(words)}
        self.total, self.distinct = total, distinct
        self.log_count = np.log10(counts + 1.0)
        own = min(OWN_CODES, len(words))
        suffixes = np.fromiter((suffix_class(word) for word in words), np.int64, len(words))
        self.symbol = np.where(np.arange(len(words)) < own, np.arange(len(words)) + SUFFIXES, suffixes)
        shared = classes - np.stack([np.bincount(suffixes[:own], w, SUFFIXES) for w in (counts[:own], np.ones(own))], axis=1)
        self.log_share = -np.log10(shared.sum(axis=1) + 1)
        code = binary_code(np.concatenate([shared[:, 0] + 1, counts[:own]]))
        self.code_length = np.array([len(nodes) for nodes, _ in code])
        self.code_start = np.cumsum(self.code_length) - self.code_length
        self.nodes = np.concatenate([np.array(nodes, np.uint32) for nodes, _ in code])
        self.node_hash = self.nodes * _HASH[0]
        self.code_bits = np.concatenate([np.array(bits, np.int8) for _, bits in code])
        self.stretched = np.zeros(_CONTEXTS * SLOTS, np.float32)
        self.evidence = np.zeros(_CONTEXTS * SLOTS, np.int8)
        self.weights = np.full((_CONTEXTS, _GATES), 1 / _CONTEXTS, np.float32)
        self.byte_bits = np.full(257, np.log2(257))

    def learn_tables(self, slots: np.ndarray, unset: np.ndarray, is_set: np.ndarray) -> None:
        self.stretched[slots] = np.log((is_set + 0.4) / (unset + 0.4))
        self.evidence[slots] = np.digitize(unset + is_set, [3, 30])
        self.levels = np.clip(np.rint(self.stretched / _STEP) + _LEVELS // 2, 0, _LEVELS - 1).astype(np.int32)

    def learn_bytes(self, counts: np.ndarray) -> None:
        """Bits of each byte of a spelled word, and last those of its end."""
        self.byte_bits = np.log2((counts + 1).sum() / (counts + 1))

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Bits that it takes to write each word byte by byte."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        bits = np.append(0, np.cumsum(self.byte_bits[np.frombuffer(b"".join(words), np.uint8)]))
        return np.diff(bits[ends], prepend=0) + self.byte_bits[256]

    def symbols(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the frequent vocabulary (-1 for other words) and code symbols."""
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        found = self.symbol[places] if len(self.symbol) else np.zeros(len(words), np.int64)
        for i in np.flatnonzero(places < 0).tolist():
            found[i] = suffix_class(words[i])
        return places, found

    def encode(self, texts: list[np.ndarray]) -> Iterator[tuple[list[int], _Coded]]:
        """The bits of texts, given as symbols, in runs of bounded size; a long text is in several runs."""
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, found in enumerate(texts):
            for start in range(0, len(found), _CHUNK_TOKENS):
                # Two symbols before the first give it its contexts.
                padded = np.concatenate([[-1, -1], found]) if start == 0 else found[start - 2 :]
                held.append((i, padded[: _CHUNK_TOKENS + 2]))
                size += len(held[-1][1])
                if size >= _CHUNK_TOKENS:
                    yield [i for i, _ in held], self._code([part for _, part in held])
                    held, size = [], 0
        if held:
            yield [i for i, _ in held], self._code([part for _, part in held])

    def _code(self, parts: list[np.ndarray]) -> _Coded:
        now, last, before = (np.concatenate([part[2 - k : len(part) - k] for part in parts]) for k in range(3))
        length = self.code_length[now]
        at = np.arange(length.sum()) + np.repeat(self.code_start[now] - (np.cumsum(length) - length), length)
        slots = np.empty((_CONTEXTS, len(at)), np.uint32)
        slots[0] = self.nodes[at]
        node_hash = self.node_hash[at]
        one = (last + 1).astype(np.uint32) * _HASH[1]
        two = (one ^ ((before + 2).astype(np.uint32) * _HASH[2])) * _HASH[1]
        for i, context in enumerate((one, two), 1):
            mixed = (np.repeat(context, length) ^ node_hash) * _HASH[2]
            slots[i] = (mixed >> np.uint32(32 - SLOT_BITS)) + np.uint32(i * SLOTS)
        ends = np.cumsum(length)[np.cumsum([len(part) - 2 for part in parts]) - 1]
        return _Coded(slots, self.code_bits[at], np.diff(ends, prepend=0))

    def _gates(self, slots: np.ndarray) -> np.ndarray:
        return self.evidence.take(slots[2]) * 3 + self.evidence.take(slots[1])

    def cases(self, coded: _Coded) -> np.ndarray:
        """A number for each bit that stands for its gate, its rounded predictions and its value."""
        case = self._gates(coded.slots).astype(np.int32)
        for slots in coded.slots:
            case = case * _LEVELS + self.levels.take(slots)
        return 2 * case + coded.bits

    def learn_weights(self, cases: np.ndarray, counts: np.ndarray) -> None:
        """Start weights for each gate by logistic regression of the bits on the predictions, given how often each case occurs."""
        gates, *levels, bits = np.unravel_index(cases, (_GATES, *[_LEVELS] * _CONTEXTS, 2))
        inputs = (np.stack(levels) - _LEVELS // 2) * _STEP
        for gate in range(_GATES):
            x, y, n = inputs[:, gates == gate], bits[gates == gate], counts[gates == gate]
            weights = self.weights[:, gate].astype(float)
            for _ in range(6):
                chance = 1 / (1 + np.exp(-np.clip(weights @ x, -12, 12)))
                curve = (x * (n * chance * (1 - chance))) @ x.T + np.eye(_CONTEXTS)
                weights += np.linalg.solve(curve, x @ (n * (y - chance)) - (weights - 1 / _CONTEXTS))
            self.weights[:, gate] = weights

    def mix(self, coded: _Coded) -> np.ndarray:
        """Log10 probability of each text's bits."""
        # Lanes of consecutive bits are read side by side, the longest first, so bits are put in the order of reading.
        n_lanes = -(-coded.lengths // _LANE)
        text = np.repeat(np.arange(len(n_lanes)), n_lanes)
        inside = np.arange(len(text)) - np.repeat(np.cumsum(n_lanes) - n_lanes, n_lanes)
        length = np.minimum(coded.lengths[text] - inside * _LANE, _LANE)
        order = np.argsort(-length, kind="stable")
        start = ((np.cumsum(coded.lengths) - coded.lengths)[text] + inside * _LANE)[order]
        active = np.searchsorted(-length[order], -np.arange(_LANE), side="left")
        ends = np.cumsum(active)
        step = np.repeat(np.arange(_LANE), active)
        lane = np.arange(ends[-1]) - np.repeat(ends - active, active)
        at = start[lane] + step
        slots, is_set = coded.slots.take(at, axis=1), coded.bits.take(at).astype(np.float32)
        inputs = self.stretched.take(slots)
        mixed = np.einsum("ij,ij->j", self.weights.take(self._gates(slots), axis=1), inputs)
        learned = np.zeros((_CONTEXTS, len(start)), np.float32)
        for end, n in zip(ends[active > 0].tolist(), active[active > 0].tolist()):
            now = slice(end - n, end)
            x = inputs[:, now]
            mixed[now] += np.einsum("ij,ij->j", learned[:, :n], x)
            learned[:, :n] += np.float32(_RATE) * (is_set[now] - 1 / (1 + np.exp(-mixed[now]))) * x
        cost = np.log(1 + np.exp(np.clip((1 - 2 * is_set) * mixed, -12, 12)))
        return -np.bincount(text[order][lane], cost, len(n_lanes)) / np.log(10)


def _texts(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[_Coded]:
    for part in (part for batch in batches for part in parts(batch.column(0).cast(pa.binary()))):
        for _, coded in model.encode([model.symbols(tokens(text))[1] for text in part]):
            yield coded


def count_bytes(counts: DataFrame) -> np.ndarray:
    """How often the distinct words of ``counts`` have each byte, and last how many words there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(257, np.int64)
        for batch in batches:
            seen[:256] += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8), minlength=256)
            seen[256] += len(batch)
        yield pa.record_batch({"place": pa.array(range(257), pa.int64()), "n": pa.array(seen)})

    found = counts.select("token").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(257, np.int64)
    result[found["place"].to_numpy()] = found["n"].to_numpy()
    return result


def fit(docs: DataFrame, text_col: str = "text") -> tuple[Model, DataFrame]:
    """Learn from all texts; returns the model and the counts of all tokens. A null text is empty."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text_col).alias("text"))
    counts = materialize(count_tokens(texts))
    suffix = F.crc32(F.expr("substring(token, greatest(octet_length(token) - 1, 1), 2)")) % SUFFIXES
    by_class = counts.groupBy(suffix.alias("suffix")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    classes = np.zeros((SUFFIXES, 2))
    classes[by_class["suffix"].to_numpy()] = np.stack([by_class["n"].to_numpy(), by_class["words"].to_numpy()], axis=1)
    frequent = counts.orderBy(F.desc("n"), "token").limit(VOCABULARY).toArrow()
    total, distinct = (int(value) for value in classes.sum(axis=0))
    model = Model(frequent["token"].to_pylist(), frequent["n"].to_numpy(), classes, total, distinct)
    model.learn_bytes(count_bytes(counts))
    shared = context.broadcast(model)

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * _CONTEXTS * SLOTS, np.int64)
        for coded in _texts(batches, shared.value):
            for slots in coded.slots:
                found = np.bincount((2 * slots + coded.bits.view(np.uint8)).view(np.int32))
                seen[: len(found)] += found
        unset, is_set = seen.reshape(-1, 2).T
        slot = np.flatnonzero(unset + is_set)
        yield pa.record_batch({"slot": pa.array(slot), "unset": pa.array(unset[slot]), "is_set": pa.array(is_set[slot])})

    tables = texts.mapInArrow(count_bits, "slot bigint, unset bigint, is_set bigint").groupBy("slot")
    tables = tables.agg(F.sum("unset").alias("unset"), F.sum("is_set").alias("is_set")).toArrow()
    model.learn_tables(*(tables[name].to_numpy() for name in ("slot", "unset", "is_set")))
    with_tables = context.broadcast(model)

    def count_cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(2 * _GATES * _LEVELS**_CONTEXTS, np.int64)
        for coded in _texts(batches, with_tables.value):
            found = np.bincount(with_tables.value.cases(coded))
            seen[: len(found)] += found
        case = np.flatnonzero(seen)
        yield pa.record_batch({"case": pa.array(case), "n": pa.array(seen[case])})

    cases = texts.mapInArrow(count_cases, "case bigint, n bigint").groupBy("case").agg(F.sum("n").alias("n")).orderBy("case").toArrow()
    model.learn_weights(cases["case"].to_numpy(), cases["n"].to_numpy())
    return model, counts


def score(docs: DataFrame, model: Model, counts: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``bits_per_byte``.

    ``score`` is the model's log10 probability of the text, and ``base_score`` that of its words
    drawn one by one by their training counts plus one. Both take a word that training lacks for one
    unknown word, whatever its letters; ``bits_per_byte`` also has the bits of spelling it. A null or empty text has one token, its
    end. Repeated rows are scored alike; columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "n_tokens bigint, n_frequent bigint, log_counts double, log_bits double, n_bytes bigint, rare array<struct<token:binary,bits:double>>"
    fields = ["n_tokens", "n_frequent", "log_counts", "log_bits", "n_bytes", "rare"]

    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.struct([("token", pa.binary()), ("bits", pa.float64())]))]

    def judge_texts(model: Model, texts: list[bytes | None]) -> pa.Array:
        rows, symbols = [], []
        for text in texts:
            words = tokens(text)
            places, found = model.symbols(words)
            known = places >= 0
            shares = model.log_share[found[found < SUFFIXES]].sum()
            in_class = model.log_count[places[known & (found < SUFFIXES)]].sum()
            rare = [words[i] for i in np.flatnonzero(~known).tolist()]
            rare = [{"token": word, "bits": bits} for word, bits in zip(rare, model.spell(rare).tolist())]
            rows.append([len(words), int(known.sum()), model.log_count[places[known]].sum(), shares + in_class, len(text or b""), rare])
            symbols.append(found)
        for places, coded in model.encode(symbols):
            for i, lost in zip(places, model.mix(coded)):
                rows[i][3] += lost
        return pa.StructArray.from_arrays([pa.array(column, of) for column, of in zip(zip(*rows), types)], fields)

    @F.arrow_udf(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            judged = [judge_texts(shared.value, texts) for texts in parts(batch.cast(pa.binary()))]
            yield pa.concat_arrays(judged) if judged else pa.array([], pa.struct(list(zip(fields, types))))

    added = ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")
    kept = [c for c in docs.columns if c != text_col and c not in added]
    judged = materialize(docs.select(*kept, judge(F.col(text_col)).alias("__judged"), F.monotonically_increasing_id().alias("__row")))
    rare = (
        judged.select("__row", F.explode("__judged.rare").alias("rare"))
        .select("__row", "rare.*")
        .join(counts, "token", "left")
        .groupBy("__row")
        .agg(
            F.count("n").alias("__known"),
            F.sum(F.log10(F.col("n") + 1)).alias("__logs"),
            F.sum(F.when(F.col("n").isNull(), F.col("bits"))).alias("__spelled"),
        )
    )
    known, logs = F.coalesce("__known", F.lit(0)), F.coalesce("__logs", F.lit(0.0))
    base = F.col("__judged.log_counts") + logs - F.col("__judged.n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1)))
    own = F.col("__judged.log_bits") + logs
    bits = F.coalesce("__spelled", F.lit(0.0)) - own * F.log2(F.lit(10.0))
    return judged.join(rare, "__row", "left").select(
        *kept,
        "__judged.n_tokens",
        (F.col("__judged.n_frequent") + known).alias("n_known"),
        base.alias("base_score"),
        own.alias("score"),
        (bits / F.greatest("__judged.n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
