"""Words, word hashes and shingles of whole texts, and the pass that computes columns from them.

Words are the byte runs between ASCII white space (`[^\\x20\\x09-\\x0D]+`), which is exactly what
`bytes.split()` gives; `bytes.lower()` folds A-Z only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_ROWS = 512
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_GAP = re.compile(rb"[ \t-\r]")


def _byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value per byte; with `fold_case` A-Z share those of a-z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


class WordHashes:
    """64-bit hashes of the words of a text, computed over the whole text at once.

    A word's hash is the sum of its bytes' values times powers of an odd base. Sums over the
    text up to a word's two ends give it, once the power of its start is divided out.
    """

    BASE = 0x9E3779B97F4A7C15
    BLOCK = 1 << 20

    def __init__(self, fold_case: bool = True):
        self.values = _byte_values(fold_case)
        self.white = np.zeros(256, bool)
        self.white[list(b" \t\n\v\f\r")] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.ones(1 << max(16, size.bit_length()), np.uint64)
            steps[1:] = self.BASE
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(self.BASE, -1, 1 << 64)
            self.inverses = np.multiply.accumulate(steps)

    def of(self, text: bytes) -> np.ndarray:
        """One hash per word, in text order. Long texts are taken in blocks that end between words."""
        if len(text) <= self.BLOCK:
            return self._block(text)
        parts, at = [], 0
        while at < len(text):
            end = at + self.BLOCK
            gap = _GAP.search(text, end)
            end = gap.start() if gap else len(text)
            parts.append(self._block(text[at:end]))
            at = end
        return np.concatenate(parts)

    def _block(self, text: bytes) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint64)
        size = len(text)
        self._grow(size)
        codes = np.frombuffer(text, np.uint8)
        inside = np.zeros(size + 2, np.int8)
        inside[1:-1] = ~self.white[codes]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self.values[codes] * self.powers[:size], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> _HALF)) * _MIXER
    values = (values ^ (values >> _HALF)) * _MIXER
    return values ^ (values >> _HALF)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words, in text order.

    A text of fewer words is one run as a whole; a text without words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for at in range(size):
        total = total * _MULTIPLIER + hashes[at:at + count]
    return mix(total)


def returning_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`run`, after which the worker returns the memory of its Arrow buffers to the system.

    Spark keeps several workers per executor waiting for later tasks, each with what it once used.
    """
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
    return wrapped


def annotate(frame: DataFrame, column: str, added: Sequence[StructField], start: Callable[[], Callable],
             keep: Sequence[str]) -> DataFrame:
    """The columns `keep` of `frame`, then `added`, computed from the texts in `column`.

    `start()` runs once per task and returns a function from a list of texts (bytes or None)
    to one value list or Arrow array per added column. Rows stay where they are: nothing is
    shuffled, and a task holds a few hundred rows at a time. A kept column named like an
    added one gives way to it.
    """
    names = {f.name for f in added}
    kept = [c for c in keep if c not in names]
    source = frame.select(*dict.fromkeys([*kept, column]))
    schema = StructType([source.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        types = None
        for batch in batches:
            if types is None:
                from pyspark.sql.pandas.types import to_arrow_type
                types = [to_arrow_type(f.dataType) for f in added]
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = part.column(part.schema.get_field_index(column)).cast(pa.binary()).to_pylist()
                values = [v if isinstance(v, pa.Array) else pa.array(v, t)
                          for v, t in zip(compute(texts), types, strict=True)]
                own = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*own, *values], names=schema.names)

    return source.mapInArrow(returning_memory(run), schema)


def filter_texts(frame: DataFrame, column: str, start: Callable[[], Callable]) -> DataFrame:
    """The rows of `frame`, all columns as given, whose text in `column` is accepted.

    `start()` runs once per task and returns a function from a list of texts (bytes or None) to
    one boolean each. Nothing is shuffled.
    """
    at = frame.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                texts = part.column(at).cast(pa.binary()).to_pylist()
                yield part.filter(pa.array(accept(texts), pa.bool_()))
    return frame.mapInArrow(returning_memory(run), frame.schema)
