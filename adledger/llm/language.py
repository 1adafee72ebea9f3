"""Tell the language of texts by error-correcting output codes.

Every language has a codeword. For each bit of the code, a classifier of hashed letter triples tells
the languages with a set bit from the rest; it is a likelihood ratio over triple counts of all
labelled training texts. A text gets the language whose codeword loses least against the classifiers'
answers, where classifiers that separate their two sides better weigh more. Languages are a small
closed set: the model has ``BUCKETS`` counts for each and is held by every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import parts

BUCKETS = 1 << 14
UNDETERMINED = "und"
# A winner whose probability is below this is reported as ambiguous.
SURE = 0.75
_LETTER = regex.compile(r"\p{L}")
_NO_LETTERS = bytes(code if code >= 0x80 or chr(code).isalpha() else 0x20 for code in range(256))


def triples(text: str) -> np.ndarray:
    """Hashes of all runs of three bytes of the text in lower case, other than letters as spaces."""
    data = np.frombuffer(b" %s " % b" ".join(text.lower().encode().translate(_NO_LETTERS).split()), np.uint8).astype(np.uint32)
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS)


def codewords(n: int) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` languages: all splits of up to five, else well-spread random ones."""
    if n <= 5:
        bits = [[1 if row == 0 else 1 - 2 * (split >> (row - 1) & 1) for row in range(n)] for split in range(1, 1 << max(0, n - 1))]
        return np.array(bits, float).reshape(len(bits), n).T
    random = np.random.default_rng(n)
    length = 10 * int(np.ceil(np.log2(n)))
    tried = [random.choice([-1.0, 1.0], (n, length)) for _ in range(50)]
    return max(tried, key=lambda code: -np.max(code @ code.T - 2 * length * np.eye(n)))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # of each triple for each bit
    trust: np.ndarray  # in each bit's classifier

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        code = codewords(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        usable = [bit for bit in range(code.shape[1]) if abs(code[:, bit].sum()) < len(languages)]
        code = code[:, usable]
        sides = [[shares[code[:, bit] == side].mean(axis=0) for bit in range(code.shape[1])] for side in (1, -1)]
        with_bit, without = (np.array(side).reshape(-1, BUCKETS) for side in sides)
        weights = np.log(with_bit / without)
        trust = ((with_bit - without) * weights).sum(axis=1)
        return cls(languages, code, weights.T.astype(np.float32), trust / trust.sum() if len(trust) else trust)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        found = triples(text)
        answers = self.weights[found].sum(axis=0, dtype=float) / np.sqrt(len(found))
        loss = (np.logaddexp(0, -self.code * answers) * self.trust).sum(axis=1) * self.code.shape[1]
        chance = np.exp(loss.min() - loss)
        return self.languages[int(loss.argmin())], float(1 / chance.sum())


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language; other rows are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            for texts, langs in zip(*map(parts, batch.columns)):
                for text, lang in zip(texts, langs):
                    if lang not in counts:
                        counts[lang] = np.zeros(BUCKETS, np.int64)
                    counts[lang] += np.bincount(triples(text), minlength=BUCKETS)
            for lang, n in counts.items():
                bucket = np.flatnonzero(n)
                yield pa.record_batch({"lang": pa.array([lang] * len(bucket), pa.string()), "bucket": pa.array(bucket, pa.int64()), "n": pa.array(n[bucket])})

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    found = labelled.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BUCKETS))
    place = {lang: i for i, lang in enumerate(languages)}
    counts[[place[lang] for lang in names], found["bucket"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel.from_counts(languages, counts)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", output: str = "language") -> DataFrame:
    """``docs`` with a column ``output``: ``lang``, ``score`` (0 to 1) and ``ambiguous``.

    A null text and one without letters are undetermined (``und``, score 0). So are all texts if
    nothing was learned. Repeated rows are judged alike; a column already named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text) for part in parts(texts) for text in part]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"]
        )

    # Nondeterministic only in name, so that a filter on the result doesn't judge the texts twice.
    judged = docs.withColumn(output, judge.asNondeterministic()(F.col(text_col)))
    ambiguous: Column = (F.col(f"{output}.lang") != UNDETERMINED) & (F.col(f"{output}.score") < SURE)
    return judged.withColumn(output, F.struct(f"{output}.lang", f"{output}.score", ambiguous.alias("ambiguous")))
