"""The text operators against brute force, and on odd rows."""

import re

import pytest
from pyspark.sql import functions as F

from skylag.llm.benchmark_overlap import overlap_report, remove_overlap
from skylag.llm.components import connected_components
from skylag.llm.language import fit_language_model, identify_languages
from skylag.llm.line_quality import LineRules, quality_report, remove_frequent_lines
from skylag.llm.personal_data import find_personal_data, redact_personal_data, span_list
from skylag.llm.simhash import near_duplicates, near_fingerprints
from skylag.llm.toxicity import fit_severity_model, score_severity
from skylag.llm.url_rules import RULE_COLUMNS, judge_urls


def spans(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(span_list(find_personal_data(F.col("text")))).first()[0], redact_personal_data(df).first()[0]


# All addresses and numbers here are made up for the test.
@pytest.mark.parametrize(("text", "found", "redacted"), [
    ("👍 mail a.b@x.org.", "email:7:16", "👍 mail <EMAIL>."),
    ("at 10.0.0.256 or 10.0.0.025", "ip:17:27", "at 10.0.0.256 or <IP>"),
    ("4111 1111 1111 1111, 4111 1111 1111 1112", "card:0:19", "<CARD>, 4111 1111 1111 1112"),
    ("call +1 (743) 555-3824", "phone:5:22", "call <PHONE>"),
    ("GB82 WEST 1234 5698 7654 32", "iban:0:27", "<IBAN>"),
    ("123-45-6789; ssn 123-45-6789", "ssn:0:11,ssn:17:28", "<SSN>; ssn <SSN>"),
    ("SSN: 123-45-6789, 987-65-4321", "ssn:5:16,ssn:18:29", "SSN: <SSN>, <SSN>"),
    ("123-45-6789 is\nmy SSN", "ssn:0:11", "<SSN> is\nmy SSN"),
    ("123-45-6789" + " " * 38 + "ssn" + " " * 38 + "123-45-6789", "", "123-45-6789" + " " * 38 + "ssn" + " " * 38 + "123-45-6789"),
    ("x4111111111111111@y.org", "email:0:23,card:1:17", "<EMAIL>"),
    ("a@b.c_d@e.f", "email:0:5,email:5:11", "<EMAIL><EMAIL>"),
    ("", "", ""), (None, "", None)])
def test_personal_data(spark, text, found, redacted):
    assert spans(spark, text) == (found, redacted)


def test_long_runs_are_read_once(spark):
    assert spans(spark, "a" * 200_000 + " " + "1" * 200_000)[0] == ""


def test_benchmark_passages_go_and_the_rest_stays(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    docs = spark.createDataFrame([
        (1, f"Before, {item.upper()}! After " + "and more " * 20), (2, item[:-20]), (3, None), (4, "clean text"), (4, "clean text"),
        (5, item), (6, "one Short item here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (9, item + " mu"), (8, "short item"), (7, None)], "item_id long, text string")
    report = {r.doc_id: (r.n_hit, r.n_items) for r in overlap_report(docs, benchmark).collect()}
    assert report == {1: (11, 2), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (11, 2), 6: (2, 1)}
    left = sorted((r.doc_id, r.text) for r in remove_overlap(docs, benchmark).where("text is not null").collect())
    assert left == [(1, "Before, ! After " + "and more " * 20), (2, item[:-20]), (4, "clean text"), (4, "clean text"), (6, "one  here")]
    assert overlap_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_near_fingerprints_are_all_pairs_within_the_radius(spark):
    base = [0, -1, 0x0123456789ABCDEF]
    values = sorted({b ^ flips for b in base for flips in (0, 1, 3, 7, 1 << 40, 7 << 33, 1 << 62 | 5, 15)})
    pairs = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"))
    assert {tuple(r) for r in found.collect()} == pairs


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 150)] + [(1, i) for i in range(2, 30)] + [(5, 5), (3, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "node long, other long")).collect()))
    assert found == {**dict.fromkeys(range(100, 151), 100), **dict.fromkeys(range(1, 30), 1)}


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {}
    for r in near_duplicates(odd_docs).collect():
        found.setdefault(r.doc_id, set()).add((r.fingerprint, r.component_id))
    assert found[0] == found[1] == found[2] == {("0" * 16, 0)} and found[7] == found[8]
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x/y", "allow")], RULE_COLUMNS)
    urls = {None: None, "no scheme": None, "http://org": None, "http://a.org/": "org/", "http://ab.org/x": "org/", "http://B.org/x?q": "b.org/x",
            "ftp://a.b.org/x/y/z#f": "b.org/x/y", "http://b.org/w": "org/", "http://b.org.net/x": None, "http://b.org/x/": "b.org/x"}
    pages = spark.createDataFrame([*enumerate(urls), (9, "http://b.org/x/")], "page_id long, url string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 11 and {r.page_id: r.rule for r in got} == dict(enumerate(urls.values()))
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_frequent_lines_are_removed_per_host(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{prose} {i}\nShared LINE ", "a" if i < 5 else "b") for i in range(7)] +
                                 [(i, prose, "c") for i in range(7, 12)] + [(12, None, None)], "doc_id long, text string, source string")
    rules = LineRules(max_documents=3)
    kept = {r.doc_id: (r.kept, r.removed_words) for r in quality_report(docs, rules=rules).collect()}
    assert kept[0] == (True, 2) and kept[5] == (True, 0) and kept[7] == (False, 60) and kept[12] == (False, 0)
    texts = {r.doc_id: r.text for r in remove_frequent_lines(docs, rules=rules).collect()}
    assert texts[0] == f"{prose} 0" and texts[5] == f"{prose} 5\nShared LINE " and texts[7] == "" and texts[12] is None


def test_boilerplate_is_a_share_of_the_hosts_documents(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    for size in (20, 400):
        # Three in ten documents hold the menu; one document, repeated in many rows, holds the motto.
        rows = [(i, f"{prose} {i}" + "\nshared menu" * (i % 10 < 3), "a") for i in range(size)]
        rows += [(size, f"{prose}\nown motto", "a")] * (size // 2) + [(None, f"{prose} {i}\nno id", "b") for i in range(size)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        removed = {(r.doc_id, r.removed_words) for r in quality_report(docs).collect()}
        assert removed == {(i, 2 if i % 10 < 3 else 0) for i in range(size)} | {(size, 0), (None, 2)}


def test_words_of_removed_lines_are_counted_like_all_words(spark):
    lines = ["Name       Price        Qty", "a\tb\tc", " \t "]
    docs = spark.createDataFrame([(i, "\n".join([*lines, *(f"word{i}x{n}" for n in range(54))]), "a") for i in range(5)],
                                 "doc_id long, text string, source string")
    assert {(r.n_words, r.removed_words, r.kept) for r in quality_report(docs).collect()} == {(60, 6, True)}


def test_repeated_windows_match_brute_force(odd_docs):
    for row, doc in zip(quality_report(odd_docs).orderBy("doc_id").collect(), odd_docs.orderBy("doc_id").collect(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        windows = list(zip(words, words[1:], words[2:]))
        seen = {i + k for i, w in enumerate(windows) if len(words) < 100 and windows.count(w) > 1 for k in range(3)}
        assert row.n_words == len(words) and (len(words) >= 100 or row.n_repeat_words == len(seen))


def test_languages_on_held_out_documents(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_languages(docs, fit_language_model(docs.where("not held"))).where("held")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()


def test_languages_of_odd_rows(odd_docs):
    for learned in (odd_docs, odd_docs.limit(0)):
        got = {r.doc_id: r for r in identify_languages(odd_docs, fit_language_model(learned)).collect()}
        assert got[0].lang_pred == got[2].lang_pred == got[9].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())


def test_severity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet").join(
        spark.read.parquet(f"{tables}/labels.parquet").withColumnRenamed("toxic", "label"), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = score_severity(docs.where(held), fit_severity_model(docs.where(~held), toxic_column="label")).groupBy("label").agg(
        F.avg(F.col("toxic").cast("int")), F.avg("severity")).orderBy("label").collect()
    assert got[0][1] < 0.02 and got[1][1] > 0.8 and got[1][2] > 1
    assert score_severity(docs.limit(5), fit_severity_model(docs.limit(0), toxic_column="label")).where("toxic").count() == 0
