"""The cleaning pipeline on a small corpus that the test makes up."""

import os

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string, found int"


def _words(seed, n=80):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i * seed) % 4001}" for i in range(n))


def _tables(spark, folder, rows, labels, items):
    for name, data, schema in (("documents", rows, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, scratch_dir):
    item = "which of these seven rivers flows through the old harbour town before it reaches the sea"
    texts = {i: _words(i) for i in range(60)}
    texts |= {100 + i: f"{_words(200 + i)} grumblefoul {_words(300 + i, 20)}" for i in range(20)}  # an invented slur
    texts |= {200: texts[5], 201: texts[5] + " more", 202: f"{_words(900)} {item} {_words(901)}", 203: None, 204: "", 205: None,
              206: f'{_words(902)} password = "qX7vT2mKp9wZ4" {_words(903)}'}
    rows = [(i, t, None, "s", None if t is None else len(t), "x", 3) for i, t in texts.items()]
    labels = [(i, 1, int(100 <= i < 120)) for i in texts if i % 5]
    _tables(spark, scratch_dir, rows, labels, [(1, item)])
    docs, kept = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(spark, stage(spark, docs, scratch_dir), name)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(60)) | {203, 204, 205, 206}
    assert set(kept["toxicity"]) == clean | {200, 201, 202}
    assert set(kept["near_duplicates"]) == clean | {202}
    assert set(kept["benchmark_decontamination"]) == set(kept["secret_scans"]) == clean
    masked = kept["secret_scans"]
    assert "[SECRET]" in masked[206].text and "qX7" not in masked[206].text and masked[206].n_chars == len(masked[206].text)
    assert all(masked[i].text == texts[i] for i in clean - {206})
    pieces = pipeline.pack(spark, docs, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == clean
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_empty_tables(spark, scratch_dir):
    _tables(spark, scratch_dir, [], [], [])
    assert pipeline.run(spark, scratch_dir).collect() == []
