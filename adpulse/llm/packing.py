"""Packing of tokenised documents into training sequences of equal length.

Documents are dealt into random groups.  Within a group, whole sequences are cut from long
documents and the rests go first-fit decreasing into open sequences; a tournament tree over
the sequences' free room finds the first that fits.  What then still gapes is filled by
cutting up the emptiest sequences.
"""

import base64
import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.texts import EXACT_VALUES, blocks, distinct, hash_runs, release_memory
from adpulse.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: A group is closed once it holds so many tokens or documents.
GROUP_TOKENS, GROUP_DOCS = 4 << 20, 8192
#: First bytes of the three-byte characters among which Unicode has white space.
WIDE_SPACE_BYTES = [0xE1, 0xE2, 0xE3]
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Token ids of many texts at once.

    A byte-level tokenizer never joins the two sides of a single space between other
    characters, and the space belongs to what follows it.  So texts are cut there, each
    distinct part of a block is tokenised once, and the ids are put together again.

    ``added`` maps marks such as an end-of-text sign, which are one token wherever a text
    holds them, to their ids; the text on either side of a mark is tokenised on its own.
    """

    def __init__(self, ranks: str, added: dict[str, int] | None = None):
        self.added = {mark.encode(): np.array([number], "<u4") for mark, number in (added or {}).items()}
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + b")")
        merges = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.token_bytes = np.zeros(max(merges.values()) + 1, np.int64)
        for token, rank in merges.items():
            self.token_bytes[rank] = len(token)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text.decode("utf-8", "replace")), "<u4")

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        """Positions of single spaces between two characters that are surely no white space."""
        at = np.flatnonzero(data == 32)
        at = at[(at > 2) & (at + 1 < len(data))]
        solid = (data > 32) & (data != 127)
        before, after = data[at - 1], data[at + 1]
        wide = (before >= 128) & ((data[at - 2] == 0xC2) | np.isin(data[at - 3], WIDE_SPACE_BYTES))
        return at[solid[at - 1] & solid[at + 1] & ~wide & ~np.isin(after, [0xC2, *WIDE_SPACE_BYTES])]

    def encode(self, docs: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, given as UTF-8, as little-endian unsigned 32-bit numbers."""
        if not self.added:
            return self._encode_plain(docs)
        parts = [self.marks.split(d) for d in docs]  # every second part is a mark
        plain = iter(self._encode_plain([x for p in parts for x in p[::2]]))
        return [next(plain) if len(p) == 1 else np.concatenate([self.added[x] if i % 2 else next(plain) for i, x in enumerate(p)])
                for p in parts]

    def _encode_plain(self, docs: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"\n".join(docs) + b"\n", np.uint8)
        firsts = np.cumsum([0, *(len(d) + 1 for d in docs)])
        starts = distinct(np.concatenate([self._cuts(data), firsts[:-1]]))
        ends = np.append(starts[1:], len(data))
        bounds = np.searchsorted(starts, firsts)
        ends[bounds[1:] - 1] -= 1  # without the line feed between texts
        edge = np.zeros(len(starts), bool)
        edge[bounds[:-1]] = edge[bounds[1:] - 1] = True

        inner = np.flatnonzero(~edge)
        hashes = hash_runs(data, starts[inner], ends[inner], EXACT_VALUES) if len(inner) else np.zeros(0, np.uint64)
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        size = (ends - starts)[inner][first]
        stops = np.cumsum(size)
        at = np.repeat(starts[inner][first] - stops + size, size) + np.arange(size.sum())
        ids = self._ids(data[at].tobytes())
        cut = np.concatenate([[0], np.searchsorted(np.cumsum(self.token_bytes[ids]), stops, side="right")])
        rim = [self._ids(data[a:b].tobytes()) for a, b in zip(starts[edge].tolist(), ends[edge].tolist())]
        begin, count = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        begin[inner], count[inner] = cut[same], np.diff(cut)[same]
        count[edge] = [len(x) for x in rim]
        begin[edge] = len(ids) + np.cumsum(count[edge]) - count[edge]
        ids = np.concatenate([ids, *rim])
        total = np.concatenate([[0], np.cumsum(count)])
        text = ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return np.split(text, total[bounds[1:-1]])


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item, largest items first into the first bin with enough room.

    Node k of the tree holds the most room free below it, so each search walks down once.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [room] * (2 * leaves)
    bins = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item] = node - leaves
        free[node] -= size
        while node > 1:
            node //= 2
            left, right = free[2 * node], free[2 * node + 1]
            free[node] = left if left > right else right
    return bins


def pack_group(lengths: np.ndarray, room: int) -> list[tuple[int, int, int, int, int]]:
    """Cut and place documents of these lengths: (document, start, length, sequence, offset)."""
    pieces, sequence = [], 0
    for doc, n in enumerate((lengths // room).tolist()):
        for k in range(n):
            pieces.append((doc, k * room, room, sequence, 0))
            sequence += 1
    rest = np.flatnonzero(lengths % room)
    size = (lengths % room)[rest]
    bins = [[] for _ in range(len(rest))]
    for item, where in enumerate(first_fit_decreasing(size, room).tolist()):
        bins[where].append((int(rest[item]), int(lengths[rest[item]] - size[item]), int(size[item])))
    bins = sorted((b for b in bins if b), key=lambda b: -sum(n for _, _, n in b))
    used = [sum(n for _, _, n in b) for b in bins]
    first, last = 0, len(bins) - 1
    while first < last:
        gap = room - used[first]
        if not gap:
            first += 1
            continue
        doc, start, n = bins[last].pop()
        taken = min(gap, n)
        bins[first].append((doc, start, taken))
        used[first] += taken
        used[last] -= taken
        if taken < n:
            bins[last].append((doc, start + taken, n - taken))
        elif not bins[last]:
            last -= 1
    for content in bins:
        offset = 0
        for doc, start, n in content:
            pieces.append((doc, start, n, sequence, offset))
            offset += n
        sequence += bool(content)
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS, end_id: int = 1,
                   added: dict[str, int] | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty; other columns are ignored);
    ``tokenizer`` lists the byte-level vocabulary, one base64 token and its id a line, and ``added`` the
    marks that are one token each (see ``read_added_tokens``).  Every document ends with ``end_id``, so an empty one is a single token.  Returns one row per piece: ``doc_id,
    start, length, doc_tokens, sequence_id, offset, ids``, the ids as little-endian unsigned
    32-bit numbers.  Each token lies in exactly one piece and the pieces of a sequence
    follow each other without gaps.  Sequence ids are unique but not consecutive.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        encoder, sequence = TextEncoder(tokenizer, added), TaskContext.get().partitionId() << 40

        def close(keys, ids):
            nonlocal sequence
            lengths = np.array([len(x) for x in ids], np.int64)
            placed = pack_group(lengths, room)
            for a in range(0, len(placed), 1024):
                doc, start, n, where, offset = (np.array(x, np.int64) for x in zip(*placed[a:a + 1024]))
                parts = [ids[d][s:s + k].tobytes() for d, s, k in zip(doc.tolist(), start.tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[d] for d in doc.tolist()], pa.int64()), pa.array(start), pa.array(n),
                     pa.array(lengths[doc]), pa.array(where + sequence), pa.array(offset), pa.array(parts, pa.binary())],
                    names=names)
            sequence += max((p[3] for p in placed), default=-1) + 1

        keys, ids, tokens = [], [], 0
        for batch in batches:
            for a, b, texts in blocks(batch.column(1)):
                new = [np.append(x, np.uint32(end_id)) for x in encoder.encode(texts)]
                keys += batch.column(0)[a:b].to_pylist()
                ids += new
                tokens += sum(map(len, new))
                if tokens >= GROUP_TOKENS or len(ids) >= GROUP_DOCS:
                    yield from close(keys, ids)
                    keys, ids, tokens = [], [], 0
            release_memory()
        if ids:
            yield from close(keys, ids)
        del keys, ids, encoder
        release_memory()

    place = F.xxhash64(F.lit("group"), "doc_id")
    dealt = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .repartition(place).sortWithinPartitions(place, "doc_id", F.length("text")))
    return dealt.mapInArrow(run, schema)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary kept in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_added_tokens(folder: str | None = None, name: str = "byte_bpe_50k.json") -> dict[str, int]:
    """The marks that the tokenizer's description adds to its vocabulary, with their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        tokens = json.load(file)["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokens):
        raise ValueError(f"{name}: added tokens that depend on the text around them are not supported")
    return {t["content"]: t["id"] for t in tokens}


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus and give each piece's place with a checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_tokenizer(), added=read_added_tokens()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
