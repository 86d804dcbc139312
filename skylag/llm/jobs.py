"""The corpus operators applied to the tables of a folder, with their production parameters.

Each job is a function ``(spark, tables_dir) -> DataFrame``.  Tokenizer files
are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.benchmark_overlap import overlap_report
from skylag.llm.byte_pairs import decode_texts, encode_texts
from skylag.llm.encoding import read_definition
from skylag.llm.language import fit_language_model, identify_languages
from skylag.llm.line_quality import quality_report
from skylag.llm.packing import pack_documents
from skylag.llm.personal_data import find_personal_data, span_list
from skylag.llm.simhash import near_duplicates
from skylag.llm.token_counts import count_section_tokens
from skylag.llm.token_files import read_token_files, write_token_files
from skylag.llm.toxicity import fit_severity_model, score_severity
from skylag.llm.url_rules import RULE_COLUMNS, judge_urls
from skylag.session import new_run_dir
from skylag.sources.tables import table_path

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), read_definition(None, "byte_bpe_50k.json"), 0, folder)
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = fit_language_model(docs.where("not held_out"))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, RULE_COLUMNS))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, as encoded within the whole text."""
    return count_section_tokens(_table(spark, tables_dir, "documents"), read_definition(None, "byte_bpe_50k.json"))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return score_severity(docs, fit_severity_model(docs.join(labels, "doc_id"))).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, without its source's boilerplate lines."""
    return quality_report(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and the spans as text and as a digest of the basic kinds."""
    found = _table(spark, tables_dir, "documents").select("doc_id", find_personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = {f"n_{k}": F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long") for k in BASE_KINDS}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), read_definition(None, "word_bpe_49k.json"), 2).drop("ids")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and of which."""
    return overlap_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to token ids and decode them again; returns each one's length and digests of both."""
    tokenizer = read_definition(None, "byte_bpe_50k.json")
    there = encode_texts(_table(spark, tables_dir, "documents"), tokenizer)
    return decode_texts(there, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
