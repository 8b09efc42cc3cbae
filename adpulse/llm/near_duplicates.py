"""Near-duplicate documents: sketches, banding and confirmation on full shingle sets.

Each document becomes the set of its distinct word shingles.  A sketch of the set is filled
by rounds of hashed placement: in every round each shingle falls into one hashed bin, a bin
keeps the smallest value of the earliest round that reached it, and after as many rounds as
there are bins each still empty bin takes the smallest value of all shingles, so every bin
fills.  Two sketches agree in a bin with a probability equal to the sets' similarity, with
less spread than independent hashes.  Documents agreeing in all bins of a band become
neighbours of the band's smallest document; the families that result are compared on their
full sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.filters import small_side
from adpulse.llm.texts import distinct, hash_shingles, hash_words, list_array, map_texts, mix
from adpulse.plans.materialize import materialize
from adpulse.sources.tables import read_table

#: 32 bands of 6 bins miss a pair of similarity 0.85 less than once in a million, and one of
#: similarity 0.8 once in ten thousand.
BANDS, ROWS = 32, 6
#: Shingles compared in one task; larger families are dealt out as pairs of parts.
PART_SHINGLES = 2_000_000


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Fill ``bins`` values from a non-empty set of hashed shingles."""
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    at = 0
    while at < bins and filled.max() == np.iinfo(np.uint64).max:
        rounds = min(max(1, int(bins * (np.log(bins) + 1) / len(shingles))), bins - at)
        number = np.arange(at, at + rounds, dtype=np.uint64)[:, None]
        value = mix(shingles[None, :] ^ mix(number + np.uint64(1)))
        place = ((value >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        np.minimum.at(filled, place.ravel().astype(np.int64),
                      ((number << np.uint64(32)) | (value & np.uint64(0xFFFFFFFF))).ravel())
        at += rounds
    for empty in np.flatnonzero(filled == np.iinfo(np.uint64).max):
        value = mix(shingles ^ mix(np.uint64([bins + empty + 1])))
        filled[empty] = np.uint64((bins + empty) << 32) | (value.min() >> np.uint64(32))
    return filled


def shingle_sets(docs: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document."""
    words, _, _, bounds, _ = hash_words(docs)
    shingles, bounds = hash_shingles(words, bounds, size)
    return [distinct(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]


def signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Per document: its number of shingles, a fingerprint of the set, and its band keys."""
    band = mix(np.arange(1, bands + 1, dtype=np.uint64))
    place = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(keys, texts):
        sets = shingle_sets(texts, shingle_words)
        marks = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        found = [mix((sketch(s, bands * rows).reshape(bands, rows) * place).sum(axis=1) + band)
                 for s in sets if len(s)]
        ends = np.concatenate([[0], np.cumsum([bands * (len(s) > 0) for s in sets])])
        values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
        return [keys[0], np.array([len(s) for s in sets], np.int64), pa.array(marks, pa.binary()),
                list_array(values, ends)]

    return map_texts(docs, ["doc_id"], "text", run,
                     "doc_id long, n_shingles long, set_mark binary, band_keys array<long>")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int):
    """Links between similar sets, enough to connect every group that similar pairs connect.

    Grows one group at a time: the sets not yet reached are compared with each member.  A
    group of n sets gives n - 1 links, from each to the smallest, instead of all its pairs.
    """
    size = np.array([len(s) for s in sets])
    left = np.arange(len(sets))
    owner = token = start = None
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    cuts = np.concatenate([[0], np.cumsum(size)])
    of = [tokens[a:b] for a, b in zip(cuts, cuts[1:])]
    reached = np.zeros(len(sets), bool)
    indexed = 0
    links = []
    for first in range(len(sets)):
        if reached[first]:
            continue
        reached[first] = True
        queue, group = [first], [first]
        while queue:
            member = queue.pop()
            left = left[~reached[left]]
            if not len(left):
                break
            if not indexed or len(left) < indexed / 2:  # an index of the sets still to reach
                token = np.concatenate([of[i] for i in left])
                owner = np.repeat(left, size[left])
                order = np.argsort(token, kind="stable")
                token, owner, indexed = token[order], owner[order], len(left)
                start = np.searchsorted(token, np.arange(tokens.max() + 2))
            a, n = start[of[member]], start[of[member] + 1] - start[of[member]]
            at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            near = left[100 * shared[left] >= percent * (size[left] + size[member] - shared[left])]
            reached[near] = True
            queue += near.tolist()
            group += near.tolist()
        lowest = ids[group].min()
        links += [(lowest, i) for i in ids[group] if i != lowest]
    return links


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                              bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents linked by shingle sets of at least ``percent`` % similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id, n_shingles, component_id, kept``.  The component is the smallest
    ``doc_id`` reachable over links and ``kept`` marks that document.  Words are split at
    ASCII white space with A-Z lower-cased; a text of fewer words than a shingle is one
    shingle.  Null, empty and blank texts have no shingles and link with nothing.

    Equal sets are merged before anything else, so a text copied onto a third of all rows
    costs one comparison.  Band neighbours form a star, never all pairs, and large families
    are compared part by part in many tasks.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    marked = materialize(spark, signatures(docs, shingle_words, bands, rows), "signatures")
    sets = marked.where("n_shingles > 0").groupBy("set_mark").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = materialize(spark, marked.join(
        sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "distinct-sets")

    keys = distinct.select("doc_id", F.explode("band_keys").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("key", "low"))
    stars = keys.join(shared, "key").where("doc_id > low").select("doc_id", "low").distinct()
    families = connected_components(stars, "doc_id", "low")

    families = materialize(spark, families.join(
        distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "families")
    parts = families.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(PART_SHINGLES)).cast("int").alias("parts"))
    dealt = (families.join(parts, "component")
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.col("node").alias("doc_id"), "component",
                     F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b")))

    def confirm(table: pa.Table) -> pa.Table:
        found = link_sets(table["doc_id"].to_numpy(), shingle_sets(table["text"].to_pylist(), shingle_words), percent)
        return pa.table({"left": pa.array([x for x, _ in found], pa.int64()),
                         "right": pa.array([y for _, y in found], pa.int64())})

    # Only texts with a neighbour need to move.
    links = (docs.withColumn("text", F.col("text").cast("binary")).join(small_side(dealt), "doc_id")
             .groupBy("component", "a", "b").applyInArrow(confirm, "left long, right long"))
    groups = connected_components(links, "left", "right")

    copies = small_side(sets.where("copies > 1").select("set_mark", "first_id"))
    first = F.coalesce("first_id", "doc_id")
    return (marked.select("doc_id", "n_shingles", "set_mark").join(copies, "set_mark", "left")
            .withColumn("node", first).join(small_side(groups), "node", "left")
            .withColumn("component_id", F.coalesce("component", "node"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus: three-word shingles, 85 % similarity."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"), 3, 85)
