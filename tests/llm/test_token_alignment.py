"""Token alignment against a plain statement of the rules, with both tokenizers run on whole texts."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from adpulse.llm.packing import read_tokenizer
from adpulse.llm.token_alignment import PerfectHash, align_tokens, build_hash, read_pieces, shard_of

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
TEXTS = [None, "", " ", "a", "hello world", "hello  world \n\n x", "  lead and trail  ", "tab\tand wide　space", "naïve café déjà",
         "🙂 emoji 🙂🙂", "text with ▁ inside", "<|endoftext|> plain <s> marks </s> <0x41> <unk>", "1234567890 12 3.14159", "it's we'll I'VE",
         "nul \x00 here", "x" * 300, "the the the the", "the the the the", "ß ﬁ ｆｕｌｌ", "a b c\u0085d", "word " * 50, "\n", "!!! ??? ...",
         "combining é mark", "​zero width", "日本語 の テキスト", "ab cd", "(a) [b] {c}: d; e, f."]


def plain_alignment(texts):
    """The rules word for word: link every overlapping pair of token occurrences."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    second = sentencepiece.SentencePieceProcessor(model_proto=read_pieces())

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a, b = [], []
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, x in side:
                out.append((i, at, at + len(x)))
                at += len(x)
            spans.append(out)
        a, b = spans
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, _, e in a if start < e <= end) + "|" + ",".join(str(i) for i, _, e in b if start < e <= end)
                  for start, end in zip([0, *ends], ends)]
        rows.append([len(a), len(b), len(groups), links, ";".join(groups)])
    counts = Counter(pair for r in rows for pair in r[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), text)
            for a, b, g, links, text in rows]


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 50])
def test_alignment_equals_the_rules(spark, pairs_at_once):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, part int")
    found = align_tokens(docs.repartition(3), read_tokenizer(), read_pieces(), pairs_at_once).orderBy("doc_id").collect()
    expected = plain_alignment(TEXTS)
    assert [r.doc_id for r in found] == list(range(len(TEXTS)))
    for text, row, want in zip(TEXTS, found, expected):
        assert tuple(row[c] for c in COLUMNS) == want, text


def test_alignment_of_corpus_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("n_chars", "doc_id").limit(60)
    found = align_tokens(docs, read_tokenizer(), read_pieces()).orderBy("doc_id").collect()
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert [tuple(r[c] for c in COLUMNS) for r in found] == plain_alignment(texts)


def test_alignment_of_an_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(), read_pieces()).collect() == []


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 60, 20_000, dtype=np.uint64))
    shards = {s: keys[shard_of(keys) == s] for s in range(0, 128, 3)}
    hashing = PerfectHash({s: (len(k), build_hash(k)) for s, k in shards.items()})
    at = 0
    for k in shards.values():
        assert sorted(hashing.numbers(k).tolist()) == list(range(at, at + len(k)))
        at += len(k)
    assert (hashing.numbers(keys[shard_of(keys) == 1]) == -1).all()
