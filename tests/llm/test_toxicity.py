"""Toxicity scores: features against a plain version, accuracy on texts kept aside, odd rows."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopstream.llm import hashing, toxicity


def test_features_are_words_and_stems():
    texts = ["Fool, FOOLISH fools!", "", None, "été 7 abcdé-abcdéf"]
    numbers, found = toxicity.text_features(*hashing.text_bytes(pa.array(texts, pa.string())))
    sizes = []
    for text in texts:
        words = re.findall(r"[a-z\x80-\U0010ffff]+", (text or "").lower())
        sizes.append(len({(None, w) for w in words} | {(n, w[:n]) for w in words for n in (4, 5, 6) if len(w) > n}))
    assert [len(set(found[numbers == k])) for k in range(4)] == sizes


def test_accuracy_on_held_out_texts(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.score_documents(spark, tables).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.6 and rates[0] < 0.02


def test_odd_rows(spark):
    # Insults made up for this test, in clean sentences.
    clean = [(k, f"the {'quick slow old new red'.split()[k % 5]} fox number {k} runs home", 0) for k in range(200)]
    toxic = [(1000 + k, f"you blorkhead, fox number {k} is slow", 1) for k in range(40)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in clean + toxic], "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in clean[:100] + toxic] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "blorkheads everywhere", 1.0), (3, "blorkheads everywhere", 1.0), (None, "home " * 50_000, 1.0)],
                                "doc_id bigint, text string, score double")
    scores = [(r.doc_id, r.score > 0.5) for r in toxicity.score_texts(odd, model).collect()]
    assert sorted(scores, key=str) == [(1, False), (2, False), (3, True), (3, True), (None, False)]
    nothing = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert all(r.score < 1e-12 for r in toxicity.score_texts(odd, nothing).collect())
    assert toxicity.score_texts(odd.limit(0), model).count() == 0


def test_risk_is_never_negative():
    # Every text has the same word: nothing tells toxic texts apart, so scores stay at the prior.
    texts = toxicity._Texts(np.zeros(50, np.int64), np.arange(51))
    model = toxicity.fit(texts, texts, 0.2)
    assert not len(model.features) and abs(1 / (1 + np.exp(-model.base)) - 0.2) < 1e-9
