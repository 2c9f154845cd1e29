"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage gets what the one before kept, and its output is written to the shared folder before the next
one starts, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream import session
from shopstream.llm import corpus, languages, mixing, near_duplicates, packing, surrogates


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language that can be told, and fill in missing language labels."""
    return languages.keep_identified(docs, languages.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one text of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_personal_data(docs, key=surrogates.surrogate_key())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in the order training reads them."""
    return mixing.training_stream(docs, position_column="training_position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and place them in sequences of fixed length, numbered as training reads them."""
    return packing.pack(docs, tokenizer_file=packing.tokenizer_path(), order="training_position")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("replace personal data", replace_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``; returns the packed pieces."""
    folder = session.new_run_dir(spark, "corpus_pipeline")
    docs = corpus.read_corpus(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
