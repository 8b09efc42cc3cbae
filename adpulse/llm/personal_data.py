"""Personal data in texts: strict patterns, and a conditional random field for other spellings.

The patterns find e-mail and IP addresses, card numbers and phone numbers in their usual form.
A linear-chain conditional random field over the shapes of words then adds what they miss,
such as ``name at host dot com``, a phone number without its country code or a card number
with a wrong digit.  It learns from a small labelled table and labels whole texts by Viterbi's
algorithm, for many stretches of words at once.
"""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.texts import BYTE_VALUES, EXACT_VALUES, LETTERS, NOT_SPACE, hash_runs, map_texts, mix
from adpulse.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: ``O`` for other words, then the first and the further words of each kind.
LABELS = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]

# ---------------------------------------------------------------- labelled table

#: Spellings to learn from; every 9 becomes a random digit.  Names and numbers are invented.
SPELLINGS = {
    "email": ["anna.b99@mail.example.com", "jo_k@example.org", "kim at example dot com", "lee9 (at) example (dot) org",
              "max[at]example.net", "eva@localhost", "sam [at] mail [dot] example [dot] com", "r.diaz@uni.example.edu",
              "ola(at)example.com", "pat@example,com"],
    "ip": ["99.199.9.99", "9.9.9.9", "192.168.99.9", "2001:db8:99::9", "fe80::9a9b:99ff:fe99:9", "10[.]9[.]99[.]9", "199.99.199.99"],
    "card": ["9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999", "9999 999999 99999", "999999999999999",
             "9999.9999.9999.9999", "9999999999999999999"],
    "phone": ["+1 (999) 555-9999", "(999) 555-9999", "999-555-9999", "999.555.9999", "+49 99 5559999", "0999 5559999",
              "0049 999 5559999", "+33 9 55 59 99 99", "09 55 59 99 99", "1-999-555-9999", "+34 999 555 999", "(099) 5559999"],
}
#: Lines with one place for a spelling.
PLACES = """
{email}|{ip}|{card}|{phone}|the words of it {email} and then more|of the and {phone} in the text|that the {card} was with|from the {ip} to the other
Write to {email} for details.|My address is {email}, thanks|E-Mail: {email}|contact {email} or visit us|Bitte an {email} schicken|Escriba a {email} hoy
mail {email} before noon|Contactez {email} pour plus|Logged in from {ip} at night|server {ip} refused|host={ip} port 80|Zugriff von {ip} gesperrt
desde {ip} con fecha|adresse {ip} bloquée|ping {ip} failed|paid with card {card} today|Card number: {card}|Visa {card} exp 09/27|Kreditkarte {card} belastet
tarjeta {card} caducada|carte {card} refusée|charge {card} again please|Call me at {phone} tomorrow|Tel. {phone}|phone: {phone}, ask for Kim
Rufen Sie {phone} an|llame al {phone} ahora|appelez le {phone} avant midi|Fax {phone}.|text {phone} to stop|mobile {phone} or office {phone}|die und {phone} der
""".strip().replace("\n", "|").split("|")
#: Lines without personal data; every 9 becomes a random digit.
OTHER_LINES = """
Version 9.9. of the licence|see section 9.9.9 for more|on 2026-09-19 at 19:99|in 1999 and 2009|order 99999 was sent|about 9,999 people|it costs $99.99 per month
the 9 of 99 items|page 99, line 9|Apache License, Version 9.0.|token = "9a99bc9d9e99f9a9b99c9d99e9f9a9b9c9d9e9f9"|key: sk9a99Bc9dE99f9|commit 9ab99c9d
99% of the time|room 999|9 9 9 9 9|1. 2. 3. 4.|99-99|99999999|id 9999999999|ISBN 999-9-99-999999-9|at the end of the day|meet at noon at the office|look at example one
der 9. Mai 1999|le 9 mai 1999 à 9h99|el 9 de mayo|https://example.com/a/9999?b=99|www.example.com|example.com is a site|the dot at the end|@kim wrote this|a@b
3.14159 and 2.71828|x = 9.99 * y|99:99:99|99/99/9999|1999-2009|A9 paper|B99|CO2 and H2O|(9) first, (99) second|[9] see notes|#999|no. 9999|build 9.99.999
""".strip().replace("\n", "|").split("|")


def labelled_lines(seed: int = 7) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """The default labelled table: ``(text, [(start, end, kind)])`` for every place and spelling."""
    rng = random.Random(seed)
    digits = lambda text: re.sub("9", lambda _: rng.choice("0123456789"), text)
    rows = [(digits(line), []) for line in OTHER_LINES for _ in range(6)]
    for place in PLACES:
        kind = re.search(r"\{(\w+)\}", place)[1]
        for spelling in SPELLINGS[kind]:
            text, spans = "", []
            for i, part in enumerate(re.split(r"\{\w+\}", place)):
                if i:
                    value = digits(spelling)
                    spans.append((len(text), len(text) + len(value), kind))
                    text += value
                text += part
            rows.append((text, spans))
    return rows


# ---------------------------------------------------------------- features of words

#: The shape of a byte: x, X and 9 for letters and digits, signs that occur in addresses and
#: numbers as they are, and 0 for all others, which shapes leave out.
_SHAPE = np.zeros(256, np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("x")
_SHAPE[65:91], _SHAPE[48:58] = ord("X"), ord("9")
for _sign in b"@.-/:+()[]_":
    _SHAPE[_sign] = _sign
_SIGNS = np.zeros(256, np.uint8)  # one bit per group of characters
for _bit, _group in enumerate(["x", "X", "9", "@", "._", "-/:", "+()", "[]"]):
    _SIGNS[np.isin(_SHAPE, list(_group.encode()))] = 1 << _bit
_LETTER_VALUES = np.where(LETTERS, BYTE_VALUES, np.uint64(0))
_DIGITS = (_SHAPE == ord("9")).astype(np.int64)
#: Rows of the small tables: signs in the word, number of digits, length in bytes.
_SMALL = (256, 32, 32)


def word_features(docs: list[bytes]):
    """``(hashes, small, starts, ends, bounds)`` of all words: three hashes each (the word's
    letters, its shape, its shape with repeats left out) and three small numbers."""
    data = np.frombuffer(b"\n".join(docs) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(NOT_SPACE[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in docs)]))
    if not len(starts):
        return np.zeros((0, 3), np.uint64), np.zeros((0, 3), np.int64), starts, ends, bounds
    shape = _SHAPE[data]
    new = (np.diff(shape, prepend=np.uint8(0)) != 0) & (shape > 0)
    new[starts] = True
    hashes = [hash_runs(data, starts, ends, _LETTER_VALUES)]
    for salt, kept in enumerate((new | (shape == ord("9")), new)):
        place = np.cumsum(kept)
        hashes.append(mix(hash_runs(shape[kept], place[starts] - 1, place[ends - 1], EXACT_VALUES) + np.uint64(salt + 1)))
    small = [np.bitwise_or.reduceat(_SIGNS[data], starts).astype(np.int64),
             np.minimum(np.add.reduceat(_DIGITS[data], starts), _SMALL[1] - 1), np.minimum(ends - starts, _SMALL[2] - 1)]
    return np.stack(hashes, axis=1), np.stack(small, axis=1), starts, ends, bounds


# ---------------------------------------------------------------- conditional random field

class WordField:
    """A linear-chain conditional random field over words.

    The score of a label is the sum of weights of the word's features and of those of the
    words before and after it; ``steps`` scores each label after each other one.  Every text
    begins and ends as if next to an ``O`` word.
    """

    def __init__(self, lines, penalty: float = 0.02, rounds: int = 120, rate: float = 0.15):
        docs = [text.encode() for text, _ in lines]
        hashes, small, starts, ends, bounds = word_features(docs)
        self.known = np.unique(hashes)
        rows = self.rows(hashes, small)
        labels = np.zeros(len(rows), np.int64)
        begin = np.cumsum([0, *(len(d) + 1 for d in docs)])
        for i, (text, spans) in enumerate(lines):
            for start, end, kind in spans:
                a, b = (begin[i] + len(text[:x].encode()) for x in (start, end))
                first, last = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b)
                labels[first], labels[first + 1:last] = LABELS.index(f"B-{kind}"), LABELS.index(f"I-{kind}")
        self._fit(rows, labels, bounds, penalty, rounds, rate)

    def rows(self, hashes: np.ndarray, small: np.ndarray) -> np.ndarray:
        """The weight rows of each word's features; hashes never seen in training share row 0."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        seen = np.where(self.known[at] == hashes, at + 1, 0)
        return np.concatenate([seen, small + len(self.known) + 1 + np.cumsum([0, *_SMALL[:-1]])], axis=1)

    def _fit(self, rows, labels, bounds, penalty, rounds, rate):
        """Maximise the penalised likelihood of the labels by gradient steps (Adam)."""
        n, size = len(LABELS), np.diff(bounds)
        word = bounds[:-1, None] + np.arange(size.max())
        here = np.arange(size.max()) < size[:, None]
        word = np.where(here, word, 0)
        before, after = np.roll(here, 1, axis=1) & here, np.roll(here, -1, axis=1) & here
        before[:, 0] = after[:, -1] = False
        weights, steps = np.zeros((rows.max() + 1, 3, n)), np.zeros((n, n))
        observed = np.eye(n)[labels]
        path = np.where(here, labels[word], 0)
        moves = np.zeros((n, n))
        np.add.at(moves, (np.concatenate([np.zeros((len(path), 1), int), path], axis=1), np.concatenate([path, np.zeros((len(path), 1), int)], axis=1)), 1.0)
        moves[0, 0] -= (~here).sum()  # the padding
        order = np.argsort(rows, axis=None, kind="stable")
        sorted_rows = rows.ravel()[order]
        firsts = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
        used, source = sorted_rows[firsts], order // rows.shape[1]
        position = np.zeros(len(rows), np.int64)
        first, last = np.zeros((2, len(rows)), bool)
        first[bounds[:-1][size > 0]] = last[bounds[1:][size > 0] - 1] = True
        moments = [np.zeros_like(x) for x in (weights, weights, steps, steps)]
        for step in range(1, rounds + 1):
            score = self._scores(weights, rows, first, last)[word]
            score[~here] = 0
            expected, pairs = _marginals(score, steps, here)
            wrong = observed.copy()
            wrong[word[here]] -= expected[here]
            shifted = np.stack([wrong, np.roll(wrong, -1, axis=0) * ~last[:, None], np.roll(wrong, 1, axis=0) * ~first[:, None]], axis=1)
            up = -penalty * weights
            up[used] += np.add.reduceat(shifted[source], firsts, axis=0)
            for k, (x, g) in enumerate(((weights, up), (steps, moves - pairs - penalty * steps))):
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                x += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights[0] = 0
        self.weights, self.steps = weights.astype(np.float32), steps.astype(np.float32)

    @staticmethod
    def _scores(weights, rows, first, last):
        """Label scores of words in a row; ``first`` and ``last`` mark the ends of texts."""
        own = weights[rows].sum(axis=1)
        score = own[:, 0].copy()
        score[1:] += own[:-1, 1] * ~first[1:, None]
        score[:-1] += own[1:, 2] * ~last[:-1, None]
        return score

    def label(self, hashes, small, bounds) -> np.ndarray:
        """The most likely labels of all words."""
        if not len(hashes):
            return np.zeros(0, np.int64)
        rows = self.rows(hashes, small)
        key = rows[:, 0]
        for k in range(1, rows.shape[1]):
            key = key * np.int64(len(self.weights) if k < 3 else _SMALL[k - 3]) + (rows[:, k] if k < 3 else small[:, k - 3])
        _, one, same = np.unique(key, return_index=True, return_inverse=True)
        own = self.weights[rows[one]].sum(axis=1)
        first, last = np.zeros((2, len(rows)), bool)
        some = np.diff(bounds) > 0
        first[bounds[:-1][some]] = last[bounds[1:][some] - 1] = True
        score = own[same, 0]
        score[1:] += own[same[:-1], 1] * ~first[1:, None]
        score[:-1] += own[same[1:], 2] * ~last[:-1, None]

        # A stretch of other labels between two O words beats O all along only if its steps
        # make up for the lead of O.  With each label's step back to O paid in advance, every
        # word has a largest gain of its own; only words in some stretch whose gains add up to
        # more than zero can differ from O, and such stretches are independent of each other.
        step = (self.steps - self.steps[:, :1]).max(axis=0) + self.steps[:, 0] - self.steps[0, 0]
        gain = (step - score[:, :1] + score)[:, 1:].max(axis=1)
        total = np.concatenate([[0.0], np.cumsum(gain, dtype=np.float64)])
        most = np.maximum.accumulate(total[::-1])[::-1][1:] - np.minimum.accumulate(total)[:-1]
        open_words = np.flatnonzero(most > -1e-3)
        out = np.zeros(len(rows), np.int64)
        begin = np.flatnonzero((np.diff(open_words, prepend=-2) != 1) | first[open_words])
        size = np.diff(np.append(begin, len(open_words)))
        for width in np.unique(np.ceil(np.log2(size))):
            some = np.ceil(np.log2(size)) == width
            at = open_words[begin[some]][:, None] + np.arange(size[some].max())
            here = np.arange(size[some].max()) < size[some][:, None]
            at = np.where(here, at, 0)
            out[at[here]] = _best_paths(score[at], self.steps, here)[here]
        return out


def _marginals(score, steps, here):
    """Expected labels of every word, and expected steps in all, by forward and backward sums."""
    move, rows = np.exp(steps), len(score)
    value = np.exp(score - score.max(axis=2, keepdims=True))
    forward, backward = np.zeros_like(value), np.zeros_like(value)
    state = np.tile(np.eye(score.shape[2])[0], (rows, 1))
    states = [state]
    for t in range(score.shape[1]):
        new = (state @ move) * value[:, t]
        state = np.where(here[:, t, None], new / new.sum(axis=1, keepdims=True), state)
        forward[:, t] = state
        states.append(state)
    pairs = np.zeros_like(steps)
    back = np.tile(move[:, 0], (rows, 1))  # the step to the O word behind the text
    end = state * back
    total = end.sum(axis=1, keepdims=True)
    pairs[:, 0] += (end / total)[here[:, 0]].sum(axis=0) + (~here[:, 0]).sum() * np.eye(len(steps))[0]
    for t in range(score.shape[1] - 1, -1, -1):
        both = forward[:, t] * back
        backward[:, t] = both / both.sum(axis=1, keepdims=True)
        ahead = value[:, t] * back
        joint = states[t][:, :, None] * move * ahead[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        pairs += joint[here[:, t]].sum(axis=0)
        new = ahead @ move.T
        back = np.where(here[:, t, None], new / new.sum(axis=1, keepdims=True), back)
    return backward, pairs


def _best_paths(score, steps, here):
    """Viterbi's algorithm for many stretches at once, each between two O words."""
    best, choices = np.tile(np.where(np.arange(len(steps)) == 0, 0, -np.inf), (len(score), 1)), []
    for t in range(score.shape[1]):
        ways = best[:, :, None] + steps
        choices.append(np.where(here[:, t, None], ways.argmax(axis=1), np.arange(len(steps))).astype(np.int8))
        best = np.where(here[:, t, None], ways.max(axis=1) + score[:, t], best)
    path = np.zeros(here.shape, np.int64)
    label = (best + steps[:, 0]).argmax(axis=1)
    for t in range(score.shape[1] - 1, -1, -1):
        path[:, t] = label
        label = choices[t][np.arange(len(label)), label].astype(np.int64)
    return path


# ---------------------------------------------------------------- patterns

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of everything in its usual form, in order."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        free = max(free, text.rfind("@", free, m.start()) + 1)
        local = text[free:m.start()]
        start = free + len(local.rstrip(_LOCAL))
        free = m.start() + 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(x) <= 3 and int(x) <= 255 for x in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


#: What a span of the field must hold at least: a sign of its kind, or so many digits.
_PLAUSIBLE = [lambda s: bool(re.search(r"@|\bat\b", s)), lambda s: bool(re.search(r"[0-9a-f](?:[.:]|\[\.\]).*[0-9a-f]", s)),
              lambda s: 13 <= sum(c.isdigit() for c in s) <= 19, lambda s: 7 <= sum(c.isdigit() for c in s) <= 15]
_EDGES = " \t\n\r\v\f.,;:!?\"'<>{}*#$&%|=~`^\\/"


def field_spans(field: WordField, docs: list[bytes]) -> list[list[tuple[int, int, int]]]:
    """What the field finds in each text, in bytes, without signs at the edges."""
    hashes, small, starts, ends, bounds = word_features(docs)
    labels = field.label(hashes, small, bounds)
    out = [[] for _ in docs]
    begin = np.cumsum([0, *(len(d) + 1 for d in docs)])
    opens = np.flatnonzero(labels % 2 == 1)
    for i, doc in zip(opens.tolist(), (np.searchsorted(bounds, opens, side="right") - 1).tolist()):
        j = i + 1
        while j < bounds[doc + 1] and labels[j] == labels[i] + 1:
            j += 1
        kind = int(labels[i] - 1) // 2
        start, end = int(starts[i] - begin[doc]), int(ends[j - 1] - begin[doc])
        text = docs[doc][start:end]
        start += len(text) - len(text.lstrip(_EDGES.encode()))
        end -= len(text) - len(text.rstrip(_EDGES.encode()))
        if start < end and _PLAUSIBLE[kind](docs[doc][start:end].decode("utf-8", "replace")):
            out[doc].append((start, kind, end))
    return out


def find_personal_data(docs: DataFrame, labelled=None) -> DataFrame:
    """Find personal data in every document.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts give no spans, other columns
    are ignored, repeated rows give repeated results.  ``labelled`` is the table to learn from,
    ``(text, [(start, end, kind)])`` per line, by default ``labelled_lines()``.  Returns
    ``doc_id, spans``: every span as ``kind, start, end, by_pattern``, counted in characters,
    by start, then kind.  Spans of the patterns all stay; the field adds those that overlap none.
    """
    field = WordField(labelled or labelled_lines())
    names = ["kind", "start", "end", "by_pattern"]

    def run(keys, blobs):
        texts = [b.decode("utf-8", "replace") for b in blobs]
        blobs = [t.encode() for t in texts]
        rows, count = [], []
        for text, blob, more in zip(texts, blobs, field_spans(field, blobs)):
            spans = [(s, k, e, True) for s, k, e in pattern_spans(text)]
            taken = list(spans)
            for start, kind, end in more:
                s = start if len(text) == len(blob) else len(blob[:start].decode())
                e = s + len(blob[start:end].decode())
                if all(e <= a or b <= s for a, _, b, _ in taken):
                    spans.append((s, kind, e, False))
            rows += sorted(spans)
            count.append(len(spans))
        columns = [pa.array([KINDS[r[1]] for r in rows], pa.string()), pa.array([r[0] for r in rows], pa.int64()),
                   pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.bool_())]
        bounds = pa.array(np.cumsum([0, *count]), pa.int32())
        return [keys[0], pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, names=names))]

    return map_texts(docs, ["doc_id"], "text", run,
                     "doc_id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: spans found by patterns, counted by kind and as a digest, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    usual = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(usual), 256).alias("base_sha256"), listed("spans").alias("spans"))
