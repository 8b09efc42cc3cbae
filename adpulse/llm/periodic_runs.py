"""Stretches of text that repeat themselves: the same words again and again at a fixed distance.

A word of such a run occurs in it at least as often as the run repeats.  So words too rare
within a segment cannot belong to a run there and split the segment; the parts are counted
and split again until nothing changes.  What survives is scanned lag by lag: a run of period
q always holds two equal neighbouring blocks of q words at a multiple of q, which prefix
hashes find without comparing every word at every lag.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.texts import EXACT_VALUES, hash_words, map_texts

MIN_WORDS, MIN_REPEATS = 24, 3
#: Pairs of neighbouring blocks compared at once.
BLOCKS_AT_ONCE = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)


def frequent_segments(words: np.ndarray, bounds: np.ndarray, min_words: int, repeats: int):
    """Split until every word of a segment occurs ``repeats`` times in it: ``(starts, ends)``."""
    _, word = np.unique(words, return_inverse=True)
    at, segment = np.arange(len(words)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    while True:
        _, same, count = np.unique(segment * (len(words) + 1) + word[at], return_inverse=True, return_counts=True)
        keep = count[same] >= repeats
        left, of = at[keep], segment[keep]
        number = np.cumsum((np.diff(left, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0)) - 1
        long = np.bincount(number)[number] >= min_words if len(number) else np.zeros(0, bool)
        if long.sum() == len(at):
            edges = np.flatnonzero(np.diff(number, prepend=-1, append=-1))
            return at[edges[:-1]], at[edges[1:] - 1] + 1
        at, segment = left[long], number[long]


def _runs_at(words: np.ndarray, lag: int):
    """Every stretch of words that equal the one ``lag`` further on, by plain comparison."""
    edges = np.flatnonzero(np.diff(words[:-lag] == words[lag:], prepend=False, append=False))
    return [(s, e + lag, lag) for s, e in zip(edges[::2].tolist(), edges[1::2].tolist())]


def lag_scan(words: np.ndarray, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """All maximal runs ``(start, end, period)`` of one segment, each with its smallest period."""
    n = len(words)
    power = np.full(n + 1, _BASE, np.uint64)
    power[0] = 1
    power = np.multiply.accumulate(power)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:-1], dtype=np.uint64)])

    def equal(start, size, lag):
        return (prefix[start + size] - prefix[start]) * power[lag] == prefix[start + size + lag] - prefix[start + lag]

    def furthest(most, matches):
        """The largest number up to ``most`` of words that still match, found by halving."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = matches(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low

    found, lags = [], np.arange(1, n // repeats + 1)
    anchors = n // lags - 1
    for group in np.split(lags, np.flatnonzero(np.diff(np.cumsum(anchors) // BLOCKS_AT_ONCE)) + 1):
        count = n // group - 1
        lag = np.repeat(group, count)
        start = (np.arange(len(lag)) - np.repeat(np.cumsum(count) - count, count)) * lag
        same = equal(start, lag, lag)
        lag, start = lag[same], start[same]
        if not len(lag):
            continue
        first = (np.diff(lag, prepend=0) != 0) | (np.diff(start, prepend=-1) != lag)
        last = np.append(first[1:], True)
        lag, start, end = lag[first], start[first], start[last] + lag[last]
        before = furthest(np.minimum(start, lag), lambda k: equal(start - k, k, lag))
        after = furthest(np.minimum(n - lag - end, lag), lambda k: equal(end, k, lag))
        found.append(np.stack([start - before, end + after + lag, lag], axis=1))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])

    def qualifying(runs):
        runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(min_words, repeats * runs[:, 2])]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]  # multiples of a period span the same words
        return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]

    runs = qualifying(runs)
    if not all(np.array_equal(words[s:e - q], words[s + q:e]) for s, e, q in runs.tolist()):
        runs = qualifying(np.array([r for q in lags.tolist() for r in _runs_at(words, q)]))  # two blocks shared a hash
    return [tuple(r) for r in runs.tolist()]


def find_runs(docs: list[bytes], min_words: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """Per document its runs ``(start, length, period)`` by start, then period."""
    words, _, _, bounds, _ = hash_words(docs, values=EXACT_VALUES)
    out = [[] for _ in docs]
    starts, ends = frequent_segments(words, bounds, min_words, repeats)
    owners = np.searchsorted(bounds, starts, side="right") - 1
    for s, e, doc in zip(starts.tolist(), ends.tolist(), owners.tolist()):
        out[doc] += [(int(s - bounds[doc]) + a, b - a, q) for a, b, q in lag_scan(words[s:e], min_words, repeats)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(doc: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those a run repeats after its first period."""
    words = doc.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, repeated in zip(words, np.cumsum(change).tolist()) if not repeated]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> DataFrame:
    """Find the periodic runs of every document and the text without their repetitions.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and
    carriage return.  A run is a stretch of words with smallest period q (words q apart are
    identical), at least ``min_words`` and ``repeats`` times q words long, that cannot be
    extended.  ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated rows
    give repeated results.  Returns ``doc_id, n_words, runs, collapsed``: the runs as
    ``start, length, period`` by start, then period (an empty list for texts without one,
    null texts included), and the words joined by one space, without those that a run
    repeats after its first period.  ``repeats`` is at least 3.
    """
    if repeats < 3:
        raise ValueError("a run repeats at least three times")
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(keys, texts):
        found = find_runs(texts, min_words, repeats)
        flat = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
        bounds = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], fields=list(run_type)))
        return [keys[0], np.array([len(t.split()) for t in texts], np.int64), listed,
                pa.array([collapse(t, r) for t, r in zip(texts, found)], pa.binary()).view(pa.string())]

    return map_texts(docs, ["doc_id"], "text", run,
                     "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
