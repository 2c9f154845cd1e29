"""The chain of corpus stages on a small table, with texts that each stage has to deal with."""

from collections import Counter

import pytest

from shopstream.llm import languages

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_and_drop_the_right_texts(spark, data_dir, tmp_path, monkeypatch):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text IS NOT NULL").limit(150)
    sound = [r for r in docs.collect() if len(r.text.split()) > 30]
    # Made up for this test: noise, a language without labels, and an exact copy; an extra column clashes with a stage's own.
    odd = [(10_001, "@@@@ 9999 #### x ½ Ⅷ"), (10_002, "今天天气很好 我们去公园散步 然后回家吃饭"), (10_003, sound[0].text), (10_004, None)]
    rows = [(r.doc_id, r.text, r.lang, r.source, 0) for r in sound] + [(i, t, None, "web", 0) for i, t in odd]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, training_position int")

    stages, kept = dict(corpus_pipeline.STAGES), {}
    current = table
    for name in stages:
        stages[name](spark, current, str(tmp_path)).write.parquet(str(tmp_path / name))
        current = spark.read.parquet(str(tmp_path / name))
        kept[name] = Counter(r.doc_id for r in current.select("doc_id").collect())
    identified, single, surrogates, mixed, packed = (set(k) for k in kept.values())
    assert identified == {r.doc_id for r in sound} | {10_003}
    assert len({sound[0].doc_id, 10_003} & single) == 1 and single <= identified and surrogates == single
    assert mixed <= single and packed == mixed and max(kept["mix sources"].values()) <= 2
    assert current.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_unlabelled_corpora_go_through(spark):
    docs = spark.createDataFrame([(1, "no labels here", None), (2, "none at all", None)], "doc_id bigint, text string, lang string")
    assert languages.keep_identified(docs, languages.learn_languages(docs)).count() == 2
