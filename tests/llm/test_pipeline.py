"""Stages of the corpus pipeline on a few documents that each of them must act on or leave alone."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kinds string"


def test_stages_clean_the_documents(spark):
    r = random.Random(2)
    texts = [" ".join(r.choice("river stone window garden paper letter morning bridge".split()) for _ in range(40)) for _ in range(6)]
    # The key is made up for the test.
    key = "-----BEGIN PRIVATE KEY-----\n" + "QUJDREVG" * 8 + "\n-----END PRIVATE KEY-----"
    texts[3] += f" {key} end"
    rows = [(i, t, "en", "a", len(t), "x") for i, t in enumerate(texts)]
    rows += [rows[0], rows[3], (10, texts[1], "en", "a", len(texts[1]), "x"), (11, None, None, "a", 0, "x"), (12, "12 34 !", "en", "a", 7, "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept.append(sorted(x["doc_id"] for x in docs.collect()))
    assert kept == [[0, 0, 1, 2, 3, 3, 4, 5, 10], [0, 1, 2, 3, 4, 5], [0, 1, 2, 3, 4, 5]]
    clean = {x["doc_id"]: x for x in docs.collect()}
    assert clean[3]["text"] == texts[3].replace(key, "[secret]") and clean[3]["n_chars"] == len(clean[3]["text"])
    assert all(clean[i]["text"] == texts[i] for i in (0, 1, 2, 4, 5))
