"""Toxicity: held-out accuracy on made-up texts, and the corrected risk itself."""

import random

import numpy as np

from tempest.llm.toxicity import fit_positive_unlabelled, fit_toxicity, score_toxicity

LABELS = "doc_id long, toxic int, text string"
# Words made up for the test; the first kind stands for insults, whose endings vary.
INSULTS, ENDINGS = ["grobba", "fnurk", "zlatter"], ["", "s", "ing", "est"]
CLEAN = [a + b for a in ("ta", "mo", "ri", "ku", "ne", "so") for b in ("lam", "dir", "vek", "pon", "sil", "rog")]


def made_texts(n, seed=1):
    r = random.Random(seed)
    toxic = [r.random() < 0.15 for _ in range(n)]
    texts = []
    for bad in toxic:
        words = r.choices(CLEAN, k=r.randrange(5, 60))
        for _ in range(r.randrange(1, 4) if bad else 0):
            words.insert(r.randrange(len(words)), r.choice(INSULTS).capitalize() + r.choice(ENDINGS) + r.choice(["", "!"]))
        texts.append(" ".join(words))
    return texts, toxic


def test_held_out_texts_are_told_apart(spark, make_docs):
    texts, toxic = made_texts(3000)
    docs = make_docs(texts)
    # Only four in ten texts are labelled; the last thousand are never learned from.
    labels = spark.createDataFrame([(i, int(t), "clash") for i, t in enumerate(toxic[:2000]) if i % 5 < 2], LABELS)
    scores = score_toxicity(docs, fit_toxicity(docs.where("doc_id < 2000"), labels)).orderBy("doc_id").collect()
    wrong = sum((r["predicted"] == 1) != toxic[r["doc_id"]] for r in scores[2000:])
    assert len(scores) == 3000 and all(0 <= r["score"] <= 1 for r in scores)
    assert wrong <= 20


def test_empty_texts_and_missing_labels(spark, make_docs):
    texts, toxic = made_texts(400)
    docs = make_docs([None, "", "grobba " * 50_000, *texts])
    labels = spark.createDataFrame([(i + 3, int(t), "") for i, t in enumerate(toxic)] + [(1, None, ""), (None, 1, "")], LABELS)
    model = fit_toxicity(docs, labels)
    rows = sorted(score_toxicity(docs.union(docs.where("doc_id = 0")), model).collect())
    assert rows[0] == rows[1] and rows[1]["score"] == rows[2]["score"] and rows[2]["predicted"] == 0
    assert rows[3]["predicted"] == 1
    assert fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert fit_toxicity(docs.limit(0), labels) is None
    assert {r["score"] for r in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_unlabelled_positives_do_not_count_as_negatives():
    r = np.random.default_rng(0)
    positive = [np.array([0]) for _ in range(200)]
    unlabelled = [np.array([0]) if r.random() < 0.3 else np.array([1]) for _ in range(2000)]
    weights, bias = fit_positive_unlabelled(positive, unlabelled, 2, prior=0.3)
    assert weights[0] + bias > 1.5 and weights[1] + bias < -1.5
