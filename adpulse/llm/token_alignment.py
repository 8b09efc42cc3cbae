"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both token sequences of a text are cut at the byte offsets where tokens of both end.  Two
tokens whose byte ranges overlap are linked, and the links of every pair of token ids are
counted over the corpus.  The distinct pairs get a minimal perfect hash, so the counts of a
task are one dense vector; the vectors are summed in a tree.  A second pass aligns the
documents again and looks up the count of each link, with the pair itself as a check.
"""

import os

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.packing import TextEncoder, read_tokenizer
from adpulse.llm.texts import EXACT_VALUES, blocks, distinct, hash_runs, mix
from adpulse.plans.materialize import materialize
from adpulse.sources.tables import read_table

#: Pairs are dealt to shards by their second id, so a shard holds all partners of an id.
SHARDS = 128
#: Count vectors summed in one task at each level of the tree.
FAN = 32
#: Pairs whose counts travel to the executors at once (17 bytes each); more take further passes.
PAIRS_AT_ONCE = 4_000_000
#: Distinct pieces of text that a task remembers before it starts anew.
PIECES = 300_000


# ---------------------------------------------------------------- minimal perfect hash

def _place(keys: np.ndarray, level: int, bits) -> np.ndarray:
    return (mix(keys ^ mix(np.uint64([level + 1]))) % np.asarray(bits, np.uint64)).astype(np.int64)


def _level_bits(keys: int) -> int:
    return -(-2 * keys // 64) * 64


def build_hash(keys: np.ndarray) -> np.ndarray:
    """The 64-bit words of a minimal perfect hash of distinct keys.

    On every level the keys left are hashed into twice as many bits; a key alone on its bit
    keeps it, the others go on.  A key's number is the count of set bits before its own.
    """
    words, level = [np.zeros(0, np.uint64)], 0
    while len(keys):
        at = _place(keys, level, _level_bits(len(keys)))
        hits = np.bincount(at, minlength=_level_bits(len(keys)))
        words.append(np.packbits(hits == 1, bitorder="little").view(np.uint64))
        keys, level = keys[hits[at] > 1], level + 1
    return np.concatenate(words)


class PerfectHash:
    """Numbers 0 to n - 1 for the keys of many shards, from the words of each shard's hash."""

    def __init__(self, shards: dict[int, tuple[int, np.ndarray]]):
        levels, at = [], 0
        for shard, (left, words) in sorted(shards.items()):
            used = 0
            while left:
                size = _level_bits(left) // 64
                levels.append((shard, at + used, size * 64))
                left -= int(np.bitwise_count(words[used:used + size]).sum())
                used += size
            at += used
        self.words = np.concatenate([np.zeros(0, np.uint64), *(w for _, (_, w) in sorted(shards.items()))])
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        shard = np.array([x[0] for x in levels], np.int64)
        first = np.searchsorted(shard, np.arange(SHARDS + 1))
        self.depth = np.diff(first)
        self.start = np.zeros((SHARDS, max(self.depth)), np.int64)
        self.bits = np.ones_like(self.start)
        for k in range(SHARDS):
            for i, (_, start, bits) in enumerate(levels[first[k]:first[k + 1]]):
                self.start[k, i], self.bits[k, i] = start, bits

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where no bit is set for it."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        shard = shard_of(keys)
        for level in range(self.start.shape[1]):
            left = left[self.depth[shard[left]] > level]
            where = shard[left]
            at = _place(keys[left], level, self.bits[where, level])
            word, bit = self.start[where, level] + (at >> 6), (at & 63).astype(np.uint64)
            found = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (self.before[word] + np.bitwise_count(below))[found]
            left = left[~found]
        return out


def shard_of(pairs: np.ndarray) -> np.ndarray:
    """The shard of each pair: a hash of its second id."""
    return (mix(pairs & np.uint64(0xFFFFFFFF)) % np.uint64(SHARDS)).astype(np.int64)


# ---------------------------------------------------------------- alignment

def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class Aligner:
    """Aligns texts piece by piece and remembers the pieces it has seen.

    Neither tokenizer joins the two sides of a single space between other characters, and
    for both the space belongs to what follows.  Texts are cut there; each distinct piece
    is tokenised and aligned once.  ``sizes`` has per piece the numbers of first tokens,
    second tokens, groups and links; ``pairs`` the linked ids of all pieces in order.
    """

    def __init__(self, ranks: str, pieces: bytes, with_text: bool):
        self.first = TextEncoder(ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        n = self.second.get_piece_size()
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(self.second.id_to_piece(list(range(n))))]
        self.piece_length = np.array([len(p) for p in self.piece_bytes], np.int64)
        self.space = self.second.piece_to_id("▁")
        self.with_text = with_text
        if with_text:  # ids as text, followed by the sign that stands after them
            first = range(len(self.first.token_bytes))
            self.signed = [b"%d%s" % (i, sign) for ids, signs in ((first, b",|"), (range(n), b",;"))
                           for sign in (signs[:1], signs[1:]) for i in ids]
        self.forget()

    def forget(self):
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.good, self.sizes = np.zeros(0, bool), np.zeros((0, 4), np.int64)
        self.pairs, self.texts = [], []

    def align(self, docs: list[bytes]):
        """The pieces of all documents, as rows of the memory, and where each document's begin."""
        data = np.frombuffer(b"".join(b" " + d + b"\n" for d in docs), np.uint8)
        firsts = np.cumsum([0, *(len(d) + 2 for d in docs)])
        starts = distinct(np.concatenate([self.first._cuts(data), firsts[:-1]]))
        ends = np.append(starts[1:], len(data))
        bounds = np.searchsorted(starts, firsts)
        ends[bounds[1:] - 1] -= 1
        hashes = hash_runs(data, starts, ends, EXACT_VALUES)
        some, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, some)
        known = np.zeros(len(some), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(at, len(self.hashes) - 1)] == some
        rows = np.zeros(len(some), np.int64)
        rows[known] = self.rows[at[known]]
        new = np.flatnonzero(~known)
        rows[new] = len(self.good) + np.arange(len(new))
        self.hashes, self.rows = np.insert(self.hashes, at[new], some[new]), np.insert(self.rows, at[new], rows[new])
        whole = data.tobytes()
        self._learn([whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
        return rows[same], bounds

    def _learn(self, pieces: list[bytes]):
        """Tokenise and align new pieces; one whose tokens do not spell it is not ``good``."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        a = [self.first.encoding.encode_ordinary(t) for t in texts]
        b = [ids or [self.space] for ids in self.second.encode([t[1:] for t in texts], num_threads=1)]
        good = np.array([b"".join([self.piece_bytes[i] for i in ids]) == p for p, ids in zip(pieces, b)], bool)
        a, b = ([x if ok else [] for x, ok in zip(side, good.tolist())] for side in (a, b))
        bounds = np.cumsum([0, *(len(p) * ok for p, ok in zip(pieces, good.tolist()))])
        n_a, n_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
        a, b = (np.array([i for x in side for i in x], np.int64) for side in (a, b))
        end_a, end_b = np.cumsum(self.first.token_bytes[a]), np.cumsum(self.piece_length[b])
        ends = distinct(np.concatenate([end_a, end_b]))
        in_a, in_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        both = np.zeros(0, bool) if not len(ends) else (end_a[in_a] == ends) & (end_b[in_b] == ends)
        cuts = np.searchsorted(ends, bounds, side="right")
        sizes = np.stack([n_a, n_b, _sums(both, cuts), np.diff(cuts)], axis=1)
        self.good, self.sizes = np.concatenate([self.good, good]), np.concatenate([self.sizes, sizes])
        self.pairs.append((a[in_a].astype(np.uint64) << np.uint64(32)) | b[in_b].astype(np.uint64))
        if self.with_text:
            groups = ends[both]
            last_a, last_b = (np.isin(x, groups, assume_unique=True) for x in (end_a, end_b))
            sign_a = a + last_a * len(self.first.token_bytes)
            sign_b = b + last_b * len(self.piece_bytes) + 2 * len(self.first.token_bytes)
            # Tokens of earlier groups of the other side, and of the same group for the second.
            place_a = np.arange(len(a)) + np.searchsorted(end_b, np.append(0, groups), side="right")[np.cumsum(last_a) - last_a]
            place_b = np.arange(len(b)) + np.searchsorted(end_a, groups, side="right")[np.cumsum(last_b) - last_b]
            order = np.zeros(len(a) + len(b), np.int64)
            order[place_a], order[place_b] = sign_a, sign_b
            signed = [self.signed[i] for i in order.tolist()]
            to = np.cumsum(np.append(0, n_a + n_b)).tolist()
            self.texts += [b"".join(signed[x:y]) for x, y in zip(to, to[1:])]


def _usable(aligner: Aligner, rows: np.ndarray, bounds: np.ndarray, docs: list[bytes]) -> np.ndarray:
    """Which documents have tokens: not empty, and spelled by both tokenizers."""
    return (_sums(~aligner.good[rows], bounds) == 0) & np.array([len(d) > 0 for d in docs], bool)


def count_links(docs: DataFrame, ranks: str, pieces: bytes) -> DataFrame:
    """Per task and shard: the distinct linked pairs and how often each is linked there."""

    def run(batches):
        aligner, seen = Aligner(ranks, pieces, False), np.zeros(0, np.int64)

        def counted():
            keys, same = np.unique(np.concatenate([np.zeros(0, np.uint64), *aligner.pairs]), return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, same, np.repeat(seen, aligner.sizes[:, 3]))
            keys, counts = keys[counts > 0], counts[counts > 0]
            order = np.argsort(shard_of(keys), kind="stable")
            keys, counts = keys[order], counts[order]
            cuts = np.searchsorted(shard_of(keys), np.arange(SHARDS + 1))
            some = np.flatnonzero(np.diff(cuts))
            bounds = pa.array(np.append(cuts[some], len(keys)), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), TaskContext.get().partitionId(), np.int32)), pa.array(some.astype(np.int32)),
                 pa.ListArray.from_arrays(bounds, pa.array(keys.view(np.int64))),
                 pa.ListArray.from_arrays(bounds, pa.array(counts))], names=["part", "shard", "pairs", "counts"])

        for batch in batches:
            for _, _, texts in blocks(batch.column(0)):
                rows, bounds = aligner.align(texts)
                seen = np.append(seen, np.zeros(len(aligner.good) - len(seen), np.int64))
                usable = np.repeat(_usable(aligner, rows, bounds, texts), np.diff(bounds))
                seen += np.bincount(rows[usable], minlength=len(seen))
                if len(seen) > PIECES:
                    yield counted()
                    aligner.forget()
                    seen = np.zeros(0, np.int64)
        yield counted()

    return docs.select(F.col("text").cast("binary")).mapInArrow(
        run, "part int, shard int, pairs array<long>, counts array<long>")


def _hash_shard(key, table):
    keys = table.column("pair").to_numpy().view(np.uint64)
    words = build_hash(keys)
    ordered = np.zeros(len(keys), np.uint64)
    ordered[PerfectHash({key[0].as_py(): (len(keys), words)}).numbers(keys)] = keys
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([len(keys)], pa.int64()),
                     "words": [words.tobytes()], "keys": [ordered.tobytes()]})


def _add_vectors(key, table):
    total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
    shard, part = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"shard": shard, "part": part, "counts": [total.tobytes()]})


def sum_counts(counted: DataFrame, hashed: DataFrame) -> DataFrame:
    """One dense vector of corpus-wide counts per shard, summed in a tree over the tasks."""
    spark = counted.sparkSession
    shards = {r.shard: (r.n, np.frombuffer(r.words, np.uint64)) for r in hashed.select("shard", "n", "words").collect()}
    sent = spark.sparkContext.broadcast(shards)
    schema = "shard int, part int, counts binary"

    def run(batches):
        hashing, size = PerfectHash(sent.value), np.zeros(SHARDS, np.int64)
        size[list(sent.value)] = [n for n, _ in sent.value.values()]
        first = np.cumsum(size) - size
        for batch in batches:
            vectors = []
            for shard, pairs, counts in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                vector = np.zeros(size[shard], np.int64)
                vector[hashing.numbers(pairs.values.to_numpy().view(np.uint64)) - first[shard]] = counts.values.to_numpy()
                vectors.append(vector.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(vectors, pa.binary())],
                                             names=["shard", "part", "counts"])

    parts = (counted.agg(F.max("part")).first()[0] or 0) + 1
    vectors = counted.select("part", "shard", "pairs", "counts").mapInArrow(run, schema)
    while True:
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN).cast("int")).groupBy("shard", "part").applyInArrow(
            _add_vectors, schema)
        parts = -(-parts // FAN)
        if parts == 1:
            return vectors.select("shard", "counts")


class CountTable:
    """Corpus-wide counts of some shards' pairs, and which are the highest of their second id."""

    def __init__(self, rows: list):
        rows = sorted(rows, key=lambda r: r.shard)
        join = lambda name, kind: np.frombuffer(b"".join(bytes(r[name]) for r in rows), kind)
        self.shards = {r.shard: (r.n, np.frombuffer(r.words, np.uint64)) for r in rows}
        self.keys, self.counts = join("keys", np.uint64), join("counts", np.int64)
        second = (self.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        highest = np.zeros(second.max(initial=-1) + 1, np.int64)
        np.maximum.at(highest, second, self.counts)
        self.best = self.counts == highest[second]

    def look_up(self, hashing: PerfectHash, pairs: np.ndarray) -> np.ndarray:
        """``[best, count]`` of each pair; zeros where the pair belongs to another shard."""
        number = hashing.numbers(pairs)
        found = number >= 0
        found[found] = self.keys[number[found]] == pairs[found]
        out = np.zeros((len(pairs), 2), np.int64)
        out[found, 0], out[found, 1] = self.best[number[found]], self.counts[number[found]]
        return out


def align_tokens(docs: DataFrame, ranks: str, pieces: bytes, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows count
    each time.  ``ranks`` is the first tokenizer's vocabulary (see ``read_tokenizer``),
    ``pieces`` the second one's model file.  Both read the text after one added space, and
    marks such as an end-of-text sign are plain text.  Returns per document ``doc_id, n_a,
    n_b, n_groups, n_links, n_best, count_sum, groups``: tokens of either side, groups
    between common token ends, linked pairs of tokens, links whose pair is the most frequent
    of its second id in the corpus (ties included), the sum of the pairs' corpus-wide
    counts, and the groups as ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty, or not
    spelled exactly by both tokenizers has no tokens: zeros and an empty ``groups``.

    A pair table larger than ``pairs_at_once`` is looked up in several passes over the texts.
    """
    spark = docs.sparkSession
    counted = materialize(spark, count_links(docs, ranks, pieces), "links")
    pairs = counted.select("shard", F.explode("pairs").alias("pair")).distinct()
    hashed = materialize(spark, pairs.groupBy("shard").applyInArrow(
        _hash_shard, "shard int, n long, words binary, keys binary"), "pair_hash")
    table = materialize(spark, hashed.join(sum_counts(counted, hashed), "shard"), "pair_counts")

    passes, room = [[]], pairs_at_once
    for shard, n in table.select("shard", "n").orderBy("shard").collect():
        if n > room and passes[-1]:
            passes.append([])
            room = pairs_at_once
        passes[-1].append(shard)
        room -= n

    names = ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    schema = "doc_id long, text binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

    def look_up(sent, last: bool):
        def run(batches):
            aligner, counts = Aligner(ranks, pieces, last), sent.value
            hashing, values = PerfectHash(counts.shards), np.zeros((0, 6), np.int64)
            for batch in batches:
                for a, b, texts in blocks(batch.column(1)):
                    known = len(aligner.good)
                    if known > PIECES:
                        aligner.forget()
                        known, values = 0, values[:0]
                    rows, bounds = aligner.align(texts)
                    new = aligner.sizes[known:]
                    found = counts.look_up(hashing, aligner.pairs[-1])
                    values = np.concatenate([values, np.concatenate(
                        [new, _sums(found, np.cumsum(np.append(0, new[:, 3])))], axis=1)])
                    usable = _usable(aligner, rows, bounds, texts)
                    out = _sums(values[rows], bounds) * usable[:, None]
                    out[:, 4] += batch.column(2)[a:b].to_numpy()
                    out[:, 5] += batch.column(3)[a:b].to_numpy()
                    kept, groups = pa.nulls(b - a, pa.binary()), [None] * (b - a)
                    if last:
                        to, rows = bounds.tolist(), rows.tolist()
                        groups = [b"".join([aligner.texts[r] for r in rows[x:y]])[:-1] if ok else b""
                                  for x, y, ok in zip(to, to[1:], usable.tolist())]
                    else:
                        kept = batch.column(1)[a:b]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[a:b], kept, *(pa.array(c) for c in out.T.copy()),
                         pa.array(groups, pa.binary()).cast(pa.string())], names=names)
        return run

    rows = docs.select("doc_id", F.col("text").cast("binary"), F.lit(0).cast("long").alias("n_best"),
                       F.lit(0).cast("long").alias("count_sum"))
    for i, shards in enumerate(passes):
        last = i == len(passes) - 1
        sent = spark.sparkContext.broadcast(CountTable(table.where(F.col("shard").isin(shards)).collect()))
        rows = rows.select("doc_id", "text", "n_best", "count_sum").mapInArrow(look_up(sent, last), schema)
        if not last:
            rows = materialize(spark, rows, "partly_counted")
    return rows.drop("text")


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The piece model kept in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the corpus between the two vocabularies and give each document's figures."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), read_tokenizer(), read_pieces())
    return aligned.select(*aligned.columns[:-1], F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
