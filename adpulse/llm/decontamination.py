"""Benchmark passages inside documents, within an edit budget.

An item of m characters that occurs in a text with at most k edits shares at least
m + 1 - q * (k + 1) of its q-grams with it, all within k diagonals of each other.  Shared
eight-byte q-grams are counted in overlapping bands of diagonals; regions that reach that
bound are verified by banded alignment.
"""

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.texts import NOT_SPACE, distinct, map_texts
from adpulse.sources.tables import read_table

Q = 8
#: Bytes of benchmark text that travel to every task at once; more are searched in turns.
TURN_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[~NOT_SPACE] = 32


def plain(data: np.ndarray):
    """Lower-case A-Z, make each run of white space one space: (bytes, their old positions)."""
    data = _LOWER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.flatnonzero(keep)


def q_grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number."""
    n = max(len(data) - Q + 1, 0)
    grams = np.zeros(n, np.uint64)
    for k in range(Q):
        part = data[k:]
        view = part[:len(part) // Q * Q].view("<u8")
        grams[k::Q] = view[:len(grams[k::Q])]
    return grams


def aligned_edits(item: np.ndarray, region: np.ndarray, shift: int, width: int):
    """Fewest edits turning ``item`` into a part of ``region``, and that part's end.

    Only diagonals within ``width`` of ``shift`` are visited.
    """
    band = np.arange(-width, width + 1)
    cost = np.where((band + shift >= 0) & (band + shift <= len(region)), 0, 1 << 20)
    for i, byte in enumerate(item):
        at = i + shift + band
        inside = (at >= 0) & (at < len(region))
        other = cost + np.where(inside, region[np.clip(at, 0, len(region) - 1)] != byte, 1 << 20)
        skip = np.append(cost[1:], 1 << 20) + 1
        best = np.where(at + 1 >= 0, np.minimum(other, skip), 1 << 20)
        cost = np.minimum.accumulate(best - band) + band
        cost = np.where(at + 1 <= len(region), cost, 1 << 20)
    end = int(cost.argmin())
    return int(cost[end]), len(item) + shift + int(band[end])


class ItemIndex:
    """The q-grams of some benchmark items, for searching blocks of documents."""

    def __init__(self, ids: list[int], texts: list[str], edit_share: float):
        items = [plain(np.frombuffer(t.strip().encode(), np.uint8))[0] for t in texts]
        self.short = [(i, x.tobytes()) for i, x in zip(ids, items) if 0 < len(x) < Q]
        used = [i for i, x in enumerate(items) if len(x) >= Q]
        self.ids, self.items = np.array([ids[i] for i in used], np.int64), [items[i] for i in used]
        size = np.array([len(x) for x in self.items], np.int64)
        self.budget = np.minimum((size * edit_share).astype(np.int64), (size - Q) // Q)
        self.bound = size + 1 - Q * (self.budget + 1)
        self.band = self.budget + 1
        grams = [q_grams(x) for x in self.items]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.gram)] = True

    @staticmethod
    def _slot(grams):
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def search(self, docs: list[bytes]):
        """Yield (document, item, edits, first byte, end byte) for each item found."""
        raw = np.frombuffer(b"\n".join(docs) + b"\n", np.uint8)
        data, old = plain(raw)
        firsts = np.searchsorted(old, np.cumsum([0, *(len(d) + 1 for d in docs)]))
        grams = q_grams(data)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        low = np.searchsorted(self.gram, grams[at])
        n = np.searchsorted(self.gram, grams[at], side="right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, diagonal = self.owner[hit], np.repeat(at, n) - self.place[hit]
        band = (diagonal + len(data)) // self.band[item]
        key = np.concatenate([item << 34 | band, item << 34 | (band + 1)])
        region, shared = np.unique(key, return_counts=True)
        region = region[shared >= self.bound[region >> 34]]
        # of those, count each q-gram of the item once
        near = np.minimum(np.searchsorted(region, key), max(len(region) - 1, 0))
        real = region[near] == key if len(region) else np.zeros(len(key), bool)
        once = distinct(near[real] << 32 | np.tile(self.place[hit], 2)[real]) >> 32
        region = region[np.bincount(once, minlength=len(region)) >= self.bound[region >> 34]]
        found = {}
        for key in region.tolist():
            i, width = key >> 34, int(self.band[key >> 34])
            first = (key & ((1 << 34) - 1)) * width - width - len(data)
            text = int(np.searchsorted(firsts, first + width + len(self.items[i]) // 2, side="right")) - 1
            text = min(max(text, 0), len(docs) - 1)
            body = data[firsts[text]:max(firsts[text + 1] - 1, firsts[text])]
            if not len(body) or found.get((text, i), (1,))[0] == 0:
                continue
            begin = max(first - int(firsts[text]), 0)
            verbatim = body[begin:begin + len(self.items[i]) + 4 * width].tobytes().find(self.items[i].tobytes())
            if verbatim >= 0:
                found[text, i] = 0, begin + verbatim, begin + verbatim + len(self.items[i])
                continue
            edits, end = aligned_edits(self.items[i], body, first + width - int(firsts[text]), 2 * width)
            if edits <= self.budget[i] and edits < found.get((text, i), (1 << 20,))[0]:
                found[text, i] = edits, max(end - len(self.items[i]), 0), end
        start = np.cumsum([0, *(len(d) + 1 for d in docs)])
        for number, item in self.short:  # too short for a q-gram: whole words, as they are
            for match in re.finditer(rb"(?<![^ ])" + re.escape(item) + rb"(?![^ ])", data.tobytes()):
                text = int(np.searchsorted(firsts, match.start(), side="right")) - 1
                first, last = (int(old[x] - start[text]) for x in (match.start(), match.end() - 1))
                yield text, number, 0, first, last + 1
        for (text, i), (edits, a, b) in sorted(found.items()):
            a, b = (int(old[min(firsts[text] + x, len(old) - 1)] - start[text]) for x in (a, b))
            yield text, self.ids[i], edits, a, min(b, len(docs[text]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Find benchmark items in documents, with edits to at most ``edit_share`` of an item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns one row per document and item found: ``doc_id, item_id,
    edits, start_byte, end_byte`` with the place in the UTF-8 text.  Case of A-Z and the
    kind and amount of white space do not count.  Null texts hold nothing, short items allow no edits, and those under
    eight bytes must occur as whole words.  The benchmark is searched in turns of bounded size, so it may
    be larger than a task's memory.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, edits int, start_byte long, end_byte long"
    size = F.octet_length("text")
    items = benchmark.select("item_id", "text").where(size > 0).distinct()
    turns = int((items.agg(F.sum(size)).first()[0] or 0) // TURN_BYTES) + 1
    found = spark.createDataFrame([], schema)
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        if not rows:
            continue
        parts = ItemIndex([r.item_id for r in rows], [r.text for r in rows], edit_share)

        def run(keys, texts, parts=parts):
            hits = list(parts.search(texts))
            columns = list(zip(*hits)) if hits else [[]] * 5
            return [keys[0][np.array(columns[0], np.int64)], np.array(columns[1], np.int64),
                    np.array(columns[2], np.int32), np.array(columns[3], np.int64), np.array(columns[4], np.int64)]

        found = found.unionByName(map_texts(docs, ["doc_id"], "text", run, schema))
    return found.groupBy("doc_id", "item_id").agg(
        F.min(F.struct("edits", "start_byte", "end_byte")).alias("best")).select("doc_id", "item_id", "best.*")


def benchmark_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the whole corpus."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
