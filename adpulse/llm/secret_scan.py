"""Leaked credentials in texts, with false positives removed by a random forest.

Candidates are private-key blocks, values that a credential's name or a login introduces,
and long runs of key characters with a digit among them elsewhere.  Each is described by its format, its length, how well its characters follow each other as in the corpus, how much of it
common words cover, path and separator signs, and the words around it.  Findings that
strong evidence labels on either side train the forest, which judges all candidates.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.sampling import bounded_sample
from adpulse.llm.texts import map_texts
from adpulse.plans.materialize import materialize
from adpulse.sources.tables import read_table

#: Labelled findings of each class on which the forest is trained.
FINDINGS_PER_CLASS = 5000
MIN_LENGTH = 12

#: Names under which programs keep credentials.
SECRET_NAMES = re.compile(rb"token|secret|passw|pwd|api.?key|auth|credential|private|bearer|access.?key", re.I)
#: Words before numbers, digests and encoded data that are public.
PUBLIC_NAMES = re.compile(
    rb"(?<![a-z])(commit|sha\d*|md5|hash|digest|checksum|version|uuid|isbn|order|invoice|phone|tel|card|id|base64)s?(?![a-z])", re.I)
#: Words that fill in for a real value.
PLACEHOLDERS = re.compile(
    rb"example|sample|placeholder|dummy|changeme|your|insert|here|test|default|none|null|value|name|path|file"
    rb"|config|index|page|image|download|version|http|www|com|org|html|static|public|user|data", re.I)
#: Formats that issuers give their credentials.
ISSUED = re.compile(rb"(AKIA|ASIA)[0-9A-Z]{16}$|gh[pousr]_\w{30,}$|xox[abprs]-[\w-]{10,}$|sk_live_\w{16,}$|AIza[\w-]{35}$")
#: How the parts of a web token begin, and other encoded JSON too.
WEB_TOKEN = re.compile(rb"eyJ[\w-]{10,}")
#: A private key with its body lines; where its end is missing, the full lines after its head.
KEY_BLOCK = re.compile(rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
                       rb"(?:(?:(?!-----).)*-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----|(?:(?:\s|\\[rn])+[A-Za-z0-9+/=]{40,})*)", re.S)
#: A value that a credential's name or a login in an address introduces, whatever its signs.
NAMED = re.compile(rb"""(?:token|secret|passw|passphrase|pwd|api.?key|credential|access.?key)[\w.-]{0,24}["']?\s{0,3}[:=]\s{0,3}"""
                   rb"""(?:"([^"\s]{4,})"|'([^'\s]{4,})'|([^\s"'<>]{4,}))""", re.I)
LOGIN = re.compile(rb"://[^\s:/@]*+:([^\s/@]+)@")
#: A value looks random if its characters follow each other so rarely (mean logarithm), or
#: if digits and other signs take turns so often.
RANDOM_TRANSITION, RANDOM_SWITCHES = -3.3, 0.15
DIGEST_OR_NUMBER = re.compile(rb"[\d+/=_-]+$|[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$", re.I)

FEATURES = ["length", "transition", "coverage", "digits", "upper", "switches", "variety", "separators",
            "secret_name", "public_name", "assigned", "quoted", "issued", "web_token"]

_KEY_BYTES = np.zeros(256, bool)
_KEY_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/=_-"]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
#: Kinds of characters for transitions: each letter, digits, white space, separators, the rest.
_KIND = np.full(256, 29)
for _byte in range(256):
    _char = chr(_byte).lower()
    _KIND[_byte] = (ord(_char) - 97 if "a" <= _char <= "z" else 26 if _char.isdigit() and _byte < 128
                    else 27 if _char in " \t\r\n" else 28 if _char in "+/=_-." else 29)
_KINDS = 30


def character_transitions(docs: DataFrame) -> np.ndarray:
    """Logarithms of how likely each kind of character follows another, from all texts."""
    def count(keys, texts):
        kind = _KIND[np.frombuffer(b"\n".join(texts), np.uint8)]
        n = np.bincount(kind[:-1] * _KINDS + kind[1:], minlength=_KINDS ** 2) if len(kind) else np.zeros(0, int)
        return [np.flatnonzero(n), n[n > 0]]

    counts = np.ones((_KINDS, _KINDS))
    pairs = map_texts(docs, [], "text", count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    for row in pairs.collect():
        counts[row.pair // _KINDS, row.pair % _KINDS] += row.n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def describe(value: bytes, before: bytes, after: bytes, transitions: np.ndarray) -> list[float]:
    """The numbers by which the forest judges one candidate, in the order of FEATURES."""
    raw = np.frombuffer(value, np.uint8)
    kind = _KIND[raw]
    words = b" ".join(re.split(rb"\s+", before)[-4:])
    return [len(value), float(transitions[kind[:-1], kind[1:]].mean()),
            sum(len(m) for m in PLACEHOLDERS.findall(value)) / len(value), float(_DIGIT[raw].mean()),
            float(((raw > 64) & (raw < 91)).mean()), float((np.diff(_DIGIT[raw].astype(int)) != 0).mean()),
            len(set(value)) / len(value), float((kind == 28).mean()),
            float(bool(SECRET_NAMES.search(words))), float(bool(PUBLIC_NAMES.search(words))),
            float(bool(re.search(rb"[=:]\s*[\"']?$", before))), float(before[-1:] in (b'"', b"'") and after[:1] == before[-1:]),
            float(bool(ISSUED.match(value) or KEY_BLOCK.match(value))), float(bool(WEB_TOKEN.match(value)))]


def known_label(value: bytes, features: list[float]):
    """1 or 0 where the evidence for or against a credential is strong, else None.

    That nothing names a random-looking value is no evidence against it.
    """
    known = dict(zip(FEATURES, features))
    if KEY_BLOCK.match(value):
        return 1
    if DIGEST_OR_NUMBER.match(value) or known["coverage"] > 0.3:
        return 0
    if known["issued"] or known["web_token"] or (known["secret_name"] and known["assigned"]):
        return 1
    if known["secret_name"] or known["assigned"]:
        return None
    random = known["transition"] < RANDOM_TRANSITION or known["switches"] > RANDOM_SWITCHES
    return None if random and not known["public_name"] else 0


def candidates(docs: DataFrame) -> DataFrame:
    """Every possible credential: its document, place, value, features and label if known."""
    transitions = character_transitions(docs)

    def find(keys, texts):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        edges = np.flatnonzero(np.diff(_KEY_BYTES[data].astype(np.int8), prepend=0))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= MIN_LENGTH
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data], dtype=np.int64)])
        long &= digits[ends] > digits[starts]
        rows, inside = [], np.zeros(len(data) + 1, bool)
        for i, text in enumerate(texts):
            for block in KEY_BLOCK.finditer(text) if b"PRIVATE KEY" in text else ():
                a, b = block.span()
                inside[firsts[i] + a:firsts[i] + b] = True
                features = describe(block[0], text[max(a - 64, 0):a], text[b:b + 1], transitions)
                rows.append((keys[0][i], a, b, block[0].decode(), known_label(block[0], features), features))
            named = [m.span(m.lastindex) for m in NAMED.finditer(text)] if b"=" in text or b":" in text else []
            named += [m.span(1) for m in LOGIN.finditer(text)] if b"://" in text else []
            for a, b in sorted(named):
                b = a + len(text[a:b].rstrip(b".,;)]}"))
                if b - a < 4 or inside[firsts[i] + a:firsts[i] + b].any():
                    continue
                inside[firsts[i] + a:firsts[i] + b] = True
                features = describe(text[a:b], text[max(a - 64, 0):a], text[b:b + 1], transitions)
                if text[a + 1:b].isalpha() and text[a + 1:b].islower() and not features[FEATURES.index("quoted")]:
                    continue  # a word of the text, as in: password: required
                features[FEATURES.index("secret_name")] = 1.0
                rows.append((keys[0][i], a, b, text[a:b].decode("utf-8", "replace"), known_label(text[a:b], features), features))
        long &= ~inside[starts] & ~inside[ends - 1]
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            i = int(np.searchsorted(firsts, a, side="right")) - 1
            text, a, b = texts[i], a - int(firsts[i]), b - int(firsts[i])
            value = text[a:b].lstrip(b"=-+/")
            if b"=" in value.rstrip(b"="):  # a name and its value without spaces
                value = value.rstrip(b"=").rpartition(b"=")[2]
                b = a + text[a:b].rindex(value) + len(value)
            a = b - len(text[:b]) + text[:b].rindex(value) if value else b
            if len(value) < MIN_LENGTH or not any(48 <= x < 58 for x in value):
                continue
            features = describe(value, text[max(a - 64, 0):a], text[b:b + 1], transitions)
            rows.append((keys[0][i], a, a + len(value), value.decode(), known_label(value, features), features))
        columns = list(zip(*rows)) if rows else [[]] * 6
        numbers = np.array(columns[5], float).reshape(-1, len(FEATURES))
        return [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                pa.array(columns[3], pa.string()), pa.array(columns[4], pa.int32()), *numbers.T.copy()]

    return map_texts(docs, ["doc_id"], "text", find, "doc_id long, start_byte long, end_byte long, value string, "
                     "label int, " + ", ".join(f"{name} double" for name in FEATURES))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Credentials in texts: ``doc_id, start_byte, end_byte, value, score``, one row each.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and null texts hold
    nothing.  ``labelled`` may give findings of your own with ``value`` and ``label`` (1 for
    a credential); they replace the built-in labels of equal values.  A private key is one
    finding with all its lines.  Named values may have any signs and four bytes or more; others
    are runs of twelve key characters or more with a digit.  A finding stays if the
    forest's ``score`` is above one half; private keys and values in an issuer's format
    score 1 unless they are labelled harmless.  Where all labelled findings are of one class
    there is nothing to learn, and the labels themselves decide.
    """
    found = candidates(docs.select("doc_id", "text"))
    if labelled is not None:
        own = labelled.groupBy("value").agg(F.max("label").cast("int").alias("own_label"))
        found = found.join(own, "value", "left").withColumn("label", F.coalesce("own_label", "label")).drop("own_label")
    found = materialize(docs.sparkSession, found, "candidates")
    sample = bounded_sample(found.withColumn("place", F.xxhash64("doc_id", "start_byte")), "label", "place",
                            FINDINGS_PER_CLASS).select("label", *FEATURES)
    sample = materialize(docs.sparkSession, sample.coalesce(4), "labelled-findings")
    place = ["doc_id", "start_byte", "end_byte", "value"]
    if sample.select("label").distinct().count() < 2:
        return found.where("label = 1").select(*place, F.lit(1.0).alias("score"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=6, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)
    sure = (F.col("issued") == 1) & (F.col("label") == 1)
    return (model.transform(found).withColumn("score", F.when(sure, 1.0).otherwise(vector_to_array("probability")[1]))
            .where("score > 0.5").select(*place, "score"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential in the whole corpus."""
    return find_secrets(read_table(spark, data_dir, "documents"))
