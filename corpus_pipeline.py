"""Turn the ``documents`` table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last return the columns of ``documents``, whose ``n_chars`` follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.benchmark_overlap import remove_overlap
from skylag.llm.encoding import read_definition
from skylag.llm.language import fit_language_model, identify_languages
from skylag.llm.packing import pack_documents
from skylag.llm.personal_data import redact_personal_data
from skylag.llm.simhash import remove_near_duplicates
from skylag.session import new_run_dir
from skylag.sources.tables import table_path

# A text whose language is predicted with a lower score is in no language for sure.
LEAST_SCORE = 0.2


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else docs.select(*columns)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts whose language is identified and is that of their label; a missing label gets the prediction.

    So null texts, texts without a letter, texts that could be in several
    languages and mislabelled ones go.  Predictions are learned from the labelled documents.  Where no document has
    both a text and a label, there is nothing to learn from: all texts with a
    letter stay, labelled ``und``.
    """
    model = fit_language_model(docs)
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), model).withColumn("lang", F.coalesce("lang", "lang_pred"))
    if model.languages:
        found = found.where((F.col("score") >= LEAST_SCORE) & (F.col("lang") == F.col("lang_pred")))
    return found.select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Documents without an id, and different texts under one id, are documents of their own.
    """
    return remove_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of benchmark items; documents that are mostly such passages go."""
    return _measured(remove_overlap(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))), docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _measured(redact_personal_data(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return pack_documents(docs, read_definition(None, "word_bpe_49k.json"), 2)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_first_copies),
    ("benchmarks", cut_benchmarks),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written as Parquet and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
