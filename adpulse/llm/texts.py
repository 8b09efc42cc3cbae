"""Vectorised text work inside Arrow tasks: words, shingles and their hashes.

Functions here take the UTF-8 bytes of a block of documents and work on all of them at once
with numpy, in slices of bounded size, so a very long document costs no more memory than
many short ones.
"""

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words are runs without space, tab, line feed, vertical tab, form feed or carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Letters of ASCII, and every byte of a longer UTF-8 character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values (by sorting: faster here than numpy's hash table)."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
BYTE_VALUES = EXACT_VALUES.copy()
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int):
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash the bytes ``data[starts[i]:ends[i]]`` of sorted runs that do not overlap.

    ``values`` gives each byte its number; bytes between runs must not matter or count 0.
    """
    out, at = np.zeros(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        to = max(int(np.searchsorted(ends, first + SLICE_BYTES)), at + 1)
        s, part = starts[at:to] - first, data[first:ends[to - 1]]
        power, inverse = _power_tables(len(part))
        total = np.add.reduceat(values[part] * power[:len(part)], s)
        out[at:to] = mix(total * inverse[s] + (ends[at:to] - starts[at:to]).astype(np.uint64) * _ODD)
        at = to
    return out


def hash_words(docs: list[bytes], word_bytes: np.ndarray = NOT_SPACE, values: np.ndarray = BYTE_VALUES):
    """Hash every word of every document, A-Z lower-cased unless ``values`` tells them apart.

    Returns ``(hashes, starts, ends, bounds, data)``: the words of document i are
    ``bounds[i]:bounds[i + 1]``; starts and ends are byte positions in ``data``, the
    documents joined by line feeds.
    """
    data = np.frombuffer(b"\n".join(docs) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(word_bytes[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    hashes = hash_runs(data, starts, ends, np.where(word_bytes, values, np.uint64(0)))
    return hashes, starts, ends, np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in docs)])), data


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int):
    """Hash every run of ``size`` words; a document with fewer words is one shingle.

    Returns ``(hashes, bounds)`` in text order, repeats included.
    """
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    new = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(new[-1]) + np.repeat(bounds[:-1] - new[:-1], count)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = np.repeat(n < size, count)
    end = np.repeat(bounds[1:], count)[short]
    total = np.zeros(new[-1], np.uint64)
    for k in range(size):
        term = padded[at + k]
        if len(end):
            term[short] *= (at[short] + k < end).astype(np.uint64)
        total = (total + term) * _ODD
    return mix(total), new


def blocks(texts: pa.Array):
    """Cut a binary column into runs of about a megabyte: (first row, end row, texts)."""
    length = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(length) - length) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)] if len(texts) else [0]
    for a, b in zip(cuts, cuts[1:]):
        yield a, b, [t or b"" for t in texts[a:b].to_pylist()]


def release_memory():
    """Give memory that is no longer used back to the machine.

    Spark keeps Python workers for later tasks; without this each would hold on to the most
    it ever needed, also while the next stage's workers run beside it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_texts(df: DataFrame, keys: list[str], text: str, function, schema: str) -> DataFrame:
    """Apply ``function(keys, docs) -> columns`` to blocks of about a megabyte of text.

    ``keys`` holds one numpy array per key column, ``docs`` the UTF-8 bytes (empty for null);
    the result is one array or Arrow array per column of ``schema``.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]]
            for a, b, docs in blocks(batch.column(len(columns))):
                out = function([c[a:b] for c in columns], docs)
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in out], names=names)
                del out, docs
            release_memory()

    source = df.select(*keys, F.col(text).cast("binary").alias("_text"))
    return source.mapInArrow(run, schema)


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
