"""Language identification in two steps: the language family, then the language within it.

Texts become hashed counts of letter triples.  Linear support vector machines, one for each
pair of classes, first choose the family; those of the family's own languages then separate
close relatives, which a single flat model confuses most.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.sampling import HELD_OUT_FOLD, bounded_sample, fold
from adpulse.llm.texts import LETTERS, map_texts
from adpulse.sources.tables import read_table

#: Labelled texts of each language on which the machines are trained.
TEXTS_PER_LANGUAGE = 1000
SIZE = 2048

#: Families of common languages by their two-letter codes; any other language is its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "celtic": "ga cy gd br",
    "turkic": "tr az kk uz ky tk",
    "indo-aryan": "hi bn ur mr pa gu ne si",
    "dravidian": "ta te kn ml",
    "semitic": "ar he am mt",
    "austronesian": "id ms tl jv mg",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_SYMBOL = np.zeros(256, np.uint32)
_SYMBOL[LETTERS] = np.arange(1, 257)[LETTERS]
_SYMBOL[65:91] = _SYMBOL[97:123]


def triple_shares(docs: list[bytes]) -> np.ndarray:
    """Square roots of each text's shares of hashed letter triples, one row per text."""
    symbol = _SYMBOL[np.frombuffer(b"\n".join(docs) + b"\n\n\n", np.uint8)]
    code = (symbol[:-2] * np.uint32(65599) + symbol[1:-1]) * np.uint32(65599) + symbol[2:]
    used = (symbol[1:-1] > 0) & ((symbol[:-2] > 0) | (symbol[2:] > 0))
    slot = ((code * np.uint32(2654435769)) >> np.uint32(21)).astype(np.int64)
    length = [len(d) + 1 for d in docs]
    doc = np.append(np.repeat(np.arange(len(docs)), length), [0] * 2)[:len(slot)]
    counts = np.bincount(doc[used] * SIZE + slot[used], minlength=len(docs) * SIZE).reshape(-1, SIZE)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def train_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes weighing alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    now = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(rounds):
        slack = np.maximum(1 - sign * (x @ ahead), 0)
        after = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (weight * sign * slack))
        now, ahead = after, after + np.float32(k / (k + 3)) * (after - now)
    return now


class PairwiseMachines:
    """One machine for each pair of classes; the class with the best sum of margins wins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = [(a, b) for a in range(len(self.classes)) for b in range(a)]
        machines = []
        for a, b in self.pairs:
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            machines.append(train_machine(x[rows], labels[rows] == self.classes[a]))
        self.weights = np.array(machines, np.float32).reshape(-1, x.shape[1] + 1)

    def predict(self, x: np.ndarray):
        """The class of each row, and the chance it has against its closest rival."""
        margin = np.clip(x @ self.weights[:, :-1].T + self.weights[:, -1], -2, 2)
        total, closest = np.zeros((len(x), len(self.classes))), np.full((len(x), len(self.classes)), 9.0)
        for k, (a, b) in enumerate(self.pairs):
            for c, m in ((a, margin[:, k]), (b, -margin[:, k])):
                total[:, c] += m
                closest[:, c] = np.minimum(closest[:, c], m)
        best = total.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * closest[np.arange(len(x)), best]))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict each text's language: ``doc_id, lang_pred, score``, one row per document.

    ``docs`` has ``doc_id`` and ``text``; ``labelled`` also has ``lang`` (rows without it are
    ignored).  ``score`` is between 0 and 1.  Null texts and texts without a letter are
    ``und`` with score 0, as is every text if nothing is labelled.
    """
    def features(keys, texts):
        return [keys[0], pa.array([row.tobytes() for row in triple_shares(texts)], pa.binary())]

    sample = bounded_sample(labelled.select("doc_id", "lang", "text").where(F.col("text").rlike(r"\p{L}")),
                            "lang", "doc_id", TEXTS_PER_LANGUAGE)
    rows = map_texts(sample, ["lang"], "text", features, "lang string, shares binary").collect()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.select("doc_id", letters.alias("known"), "text")
    if not rows:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    x = np.stack([np.frombuffer(r.shares, np.float32) for r in rows])
    lang = np.array([r.lang for r in rows], object)
    family = np.array([FAMILY_OF.get(code, code) for code in lang], object)
    families = PairwiseMachines(x, family)
    members = [PairwiseMachines(x[family == f], lang[family == f]) for f in families.classes]

    def predict(keys, texts):
        shares = triple_shares(texts)
        group, score = families.predict(shares)
        name = np.full(len(texts), "und", object)
        for k, machines in enumerate(members):
            rows = np.flatnonzero((group == k) & keys[1].astype(bool))
            best, chance = machines.predict(shares[rows])
            name[rows] = np.array(machines.classes, object)[best]
            score[rows] *= chance
        return [keys[0], pa.array(name, pa.string()), np.where(keys[1].astype(bool), score, 0.0)]

    return map_texts(docs, ["doc_id", "known"], "text", predict, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, learning from three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id") == HELD_OUT_FOLD
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
