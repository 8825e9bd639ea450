"""Ready-made queries that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, data_dir)`` and covers its whole tables. Results name rows by id and
give counts and digests, so that they can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import benchmark_overlap, language_model, main_text, mixing, quality_forest, repeated_passages, secret_scan, simhash, surrogates, url_rules
from folio.sources.tables import read_table

URL_RULES = [
    url_rules.ListedRule("allow", "org", "/"),
    url_rules.ListedRule("block", "example.org", "/es/"),
    url_rules.ListedRule("block", "example.org", "/en/1"),
    url_rules.ListedRule("allow", "com", "/fr/"),
    url_rules.ListedRule("block", "com", "/de/"),
]


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every use of a document in the flattest source mixture of at most four passes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "n_tokens", "pass", "position")


def surrogate_texts(spark: SparkSession, data_dir: str, key: str = "folio") -> DataFrame:
    """Every document's text with personal data replaced, and the number of replacements.

    The default key is public; give a secret one to keep surrogates from being traced."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, key)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a fifth of them is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return language_model.score_documents(documents, "crc32(cast(doc_id AS string)) % 5 = 1")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside a 10-word window of a benchmark item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlap(documents, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words that 50-word windows share with earlier documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated(documents)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    forest = quality_forest.fit(documents, read_table(spark, data_dir, "labels"))
    return quality_forest.judge(documents, forest, lambda c: c == "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, listed rule and verdict of every page's URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), ["doc_id"])
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: those that stand openly counted by kind, and the spans of all."""
    found = secret_scan.scan_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s.layers == "")
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ["assign", "access", "hex"]), F.sha2(spans(plain), 256).alias("base_sha256"), spans("secrets").alias("spans"))
