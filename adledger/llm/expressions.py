"""Small helpers for column expressions and the batches behind them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


TEXTS_AT_ONCE = 256


def parts(values: pa.Array) -> Iterator[list]:
    """The values of a batch, with few of them held as Python objects at a time."""
    for start in range(0, len(values), TEXTS_AT_ONCE):
        yield values.slice(start, TEXTS_AT_ONCE).to_pylist()
