"""Toxicity scores by weak supervision.

Whole words and word beginnings that labelled toxic texts use far more than clean ones
become voters.  A generative label model, fitted by expectation maximisation on the vote
counts of the whole corpus, estimates how often each voter fires on either class and how
strongly voters repeat each other; its posteriors label a sample of documents, on which a
linear classifier over a wider vocabulary is trained.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.sampling import HELD_OUT_FOLD, bounded_sample, fold
from adpulse.llm.texts import BYTE_VALUES, LETTERS, hash_words, list_array, map_texts, mix
from adpulse.plans.materialize import materialize
from adpulse.sources.tables import read_table

#: Labelled rows of each class from which words are learned.
LABELLED_PER_CLASS = 3000
#: Documents with votes on which the classifier is trained.
TRAINING_ROWS = 20_000
#: Voters of the label model: their vote patterns, 2 ** VOTERS at most, fit on the driver.
VOTERS = 20
VOCABULARY = 512
#: Natural logarithm of the odds against a pattern's link with toxic labels being chance.
SURPRISE = 9
PREFIXES = (4, 5, 6, 8)


def word_patterns(docs: list[bytes]):
    """Hashes of every word (three bytes or more) and its beginnings, and their documents."""
    words, starts, ends, bounds, data = hash_words(docs, LETTERS)
    doc = np.repeat(np.arange(len(docs)), np.diff(bounds))
    length = ends - starts
    found, owners = [words[length >= 3]], [doc[length >= 3]]
    total = np.zeros(len(words), np.uint64)
    for k in range(max(PREFIXES)):
        total = (total + BYTE_VALUES[data[np.minimum(starts + k, len(data) - 1)]]) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in PREFIXES:
            found.append(mix(total[length > k + 1] + np.uint64(k + 1)))
            owners.append(doc[length > k + 1])
    return np.concatenate(found), np.concatenate(owners)


def _distinct(patterns, owners, docs: int):
    """Each pattern once per document, sorted by document."""
    order = np.lexsort((patterns, owners))
    patterns, owners = patterns[order], owners[order]
    new = np.ones(len(patterns), bool)
    new[1:] = (patterns[1:] != patterns[:-1]) | (owners[1:] != owners[:-1])
    return patterns[new], owners[new]


def telling_patterns(sample: DataFrame, limit: int) -> np.ndarray:
    """The patterns that labelled toxic texts contain too often for chance, strongest first.

    ``sample`` has ``toxic``, ``text`` and ``weight``, the labelled rows each one stands for.  A pattern counts if so many toxic texts among
    those holding it are very unlikely by chance.
    """
    def count(keys, docs):
        patterns, owners = _distinct(*word_patterns(docs), len(docs))
        values, where = np.unique(patterns, return_inverse=True)
        toxic = np.bincount(where, (keys[0] * keys[1])[owners], len(values))
        return [values.view(np.int64), toxic, np.bincount(where, keys[1][owners], len(values))]

    rate, rows = sample.agg(F.sum(F.col("toxic") * F.col("weight")) / F.sum("weight"), F.count("*")).first()
    if not rows or not 0 < rate < 1:
        return np.zeros(0, np.uint64)
    counts = (map_texts(sample, ["toxic", "weight"], "text", count, "pattern long, toxic double, n double")
              .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    share = F.col("toxic") / F.col("n")
    surprise = F.col("toxic") * F.log(share / rate) + F.when(
        share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - rate))).otherwise(0)
    best = (counts.where((F.col("toxic") > 1) & (share > (5 + rate) / 6))
            .withColumn("surprise", surprise).where(F.col("surprise") > SURPRISE)
            .orderBy(F.desc("surprise"), "pattern").limit(limit))
    return np.array([r.pattern for r in best.select("pattern").collect()], np.int64).view(np.uint64)


def find_patterns(docs: DataFrame, keys: list[str], types: str, vocabulary: np.ndarray) -> DataFrame:
    """Add ``hits``, the positions in ``vocabulary`` of the patterns that a text contains."""
    order = np.argsort(vocabulary)
    known = vocabulary[order]
    maybe = np.zeros(1 << 16, bool)
    maybe[(known >> np.uint64(48)).astype(np.int64)] = True

    def run(columns, texts):
        patterns, owners = word_patterns(texts)
        likely = maybe[(patterns >> np.uint64(48)).astype(np.int64)]
        patterns, owners = patterns[likely], owners[likely]
        at = np.minimum(np.searchsorted(known, patterns), max(len(known) - 1, 0))
        real = known[at] == patterns if len(known) else np.zeros(0, bool)
        hits, owners = _distinct(order[at[real]], owners[real], len(texts))
        return [*columns, list_array(hits.astype(np.int32), np.searchsorted(owners, np.arange(len(texts) + 1)))]

    return map_texts(docs, keys, "text", run, f"{types}, hits array<int>")


def choose_voters(hits: list, toxic: np.ndarray, size: int, voters: int) -> list[int]:
    """Pick patterns that each find toxic texts which the earlier ones miss."""
    holds = np.zeros((len(hits), size), bool)
    for i, found in enumerate(hits):
        holds[i, found] = True
    open_, chosen = toxic.astype(bool), []
    while len(chosen) < voters and size:
        gain = holds[open_].sum(axis=0)
        best = int(gain.argmax())
        if gain[best] < 2:
            break
        chosen.append(best)
        open_ = open_ & ~holds[:, best]
    return chosen


def fit_label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, rate: float, rounds: int = 30):
    """Posterior chance of the toxic class for each row of ``votes`` (patterns of 0 and 1).

    ``counts`` are documents per row; ``known`` holds, per row, the labelled clean and toxic
    ones.  Each voter has its own firing rate on either class, and abstains where it does not
    fire; that no voter at all fires counts as a vote of its own.  Voters of a text that fire together more than independent ones
    would, within a class, share their weight.
    """
    silent = ~votes.any(axis=1)
    votes = np.column_stack([votes, silent])
    posterior = np.where(silent, rate / 10, 0.9)
    for _ in range(rounds):
        rates, fired, masses = [], [], []
        for label in (0, 1):
            mass = counts * (posterior if label else 1 - posterior) + known[:, label]
            on = (mass @ votes + 0.5) / (mass.sum() + 1)
            centred = (votes - on) / np.sqrt(on * (1 - on))
            fired.append(np.clip((centred * mass[:, None]).T @ centred / max(mass.sum(), 1), 0, 1))
            rates.append(on)
            masses.append(mass.sum() + 1)
        together = np.maximum(*fired)
        np.fill_diagonal(together, 0)
        shared = votes / (1 + votes @ together)
        odds = np.log(masses[1] / masses[0]) + shared @ np.log(rates[1] / rates[0])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(holds: np.ndarray, target: np.ndarray, weight: np.ndarray, rounds: int = 400):
    """Logistic regression on soft labels by accelerated gradient steps: (weights, offset)."""
    x = np.hstack([holds, np.ones((len(holds), 1))]).astype(np.float64)
    weight = weight / weight.sum()
    penalty = np.append(np.full(holds.shape[1], 1e-5), 0)
    step = 1 / (x.T @ (weight * x.sum(axis=1)) / 4 + penalty + 1e-9)
    now = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - target
        after = ahead - step * (x.T @ (weight * error) + penalty * ahead)
        now, ahead = after, after + k / (k + 3) * (after - now)
    return now[:-1], now[-1]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text between 0 and 1, higher where toxic labels are likelier.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1,
    nulls ignored).  Returns ``doc_id, score``, one row per document; null and empty texts
    get the score of a text without votes.  Without labels of both classes every text
    scores the labelled share of toxic texts, 0 if there are no labels.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sample = bounded_sample(labels.select("doc_id", F.col("toxic").cast("long").alias("toxic")),
                            "toxic", "doc_id", LABELLED_PER_CLASS)
    sample = materialize(spark, docs.join(F.broadcast(sample), "doc_id"), "labelled-texts")
    vocabulary = telling_patterns(sample, VOCABULARY)
    rate = sample.agg(F.sum(F.col("toxic") * F.col("weight")) / F.sum("weight")).first()[0] or 0.0
    if not len(vocabulary):
        return docs.select("doc_id", F.lit(float(rate)).alias("score"))

    marked = find_patterns(sample.withColumn("weight", F.col("weight").cast("double")), ["toxic", "weight"],
                           "toxic long, weight double", vocabulary).collect()
    voters = choose_voters([r.hits for r in marked], np.array([r.toxic for r in marked]), len(vocabulary), VOTERS)
    first = [*voters, *(i for i in range(len(vocabulary)) if i not in set(voters))]
    place = {old: new for new, old in enumerate(first)}
    found = materialize(spark, find_patterns(docs, ["doc_id"], "doc_id long", vocabulary[first]), "votes")

    mask = F.expr(f"aggregate(hits, 0L, (m, i) -> if(i < {len(voters)}, m | shiftleft(1L, i), m))")
    rows = found.groupBy(mask.alias("mask")).count().collect()
    masks = {r["mask"]: k for k, r in enumerate(rows)}
    known = np.zeros((len(rows), 2))
    for r in marked:
        key = sum(1 << place[i] for i in r.hits if place[i] < len(voters))
        if key in masks:
            known[masks[key], r.toxic] += r.weight
    votes = ((np.array([[r["mask"]] for r in rows]) >> np.arange(len(voters))) & 1).astype(float)
    posterior = fit_label_model(votes, np.array([r["count"] for r in rows], float), known, rate)

    voted = found.where(F.size("hits") > 0)
    total, silent = voted.count(), next((r["count"] for r in rows if not r["mask"]), 0)
    chosen = voted if total <= TRAINING_ROWS else voted.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int((1 << 30) * TRAINING_ROWS / total)))
    training = [(r["mask"], r.hits) for r in chosen.select(mask.alias("mask"), "hits").collect()]
    holds = np.zeros((len(training) + 1, len(vocabulary)), np.float32)
    for i, (_, hits) in enumerate(training):
        holds[i, hits] = 1
    target = np.array([*(posterior[masks[m]] for m, _ in training), posterior[masks[0]] if 0 in masks else rate])
    weight = np.append(np.full(len(training), max(1.0, total / TRAINING_ROWS)), max(silent, 1))
    weights, offset = fit_linear(holds, target, weight)
    table = F.array(*[F.lit(float(w)) for w in weights])
    margin = F.aggregate("hits", F.lit(float(offset)), lambda total, i: total + F.get(table, i))
    return found.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole corpus, learning from the labels of three of four folds."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id") != HELD_OUT_FOLD)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
