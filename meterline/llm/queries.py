"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import contamination, language, licences, line_rules, mixing, passages, quality, simhash, site_spread
from meterline.llm import ranking, tokens, url_rules
from meterline.session import table_path

#: Sites and sections to take or leave; the longest fitting rule decides.
SITE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
              ("com/de/", "block")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int):
    """Fold of a document by the checksum of its id, fixed across runs and tables."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_languages(docs, docs.where(_fold(3) != 1).select("text", "lang"))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether it survives line-first cleaning."""
    return line_rules.clean_lines(_table(spark, tables_dir, "documents")).drop("clean_text")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL by site rules, else by unwanted words."""
    rules = [url_rules.site_rule(*rule) for rule in SITE_RULES] + [url_rules.word_rule(w) for w in url_rules.UNWANTED_WORDS]
    rules += [url_rules.word_rule(w, in_host=True) for w in url_rules.UNWANTED_HOST_WORDS]
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn in tempered source proportions, with the block and place each goes to."""
    drawn = mixing.mix_sources(_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return drawn.drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document left after removing 50-word passages that an earlier document holds."""
    cut = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return site_spread.remove_boilerplate(_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.Discriminant:
    """Quality classifier learnt from the labelled documents outside the held-out fold."""
    return quality.fit_discriminant(docs.where(_fold(5) != 0), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and the decision at 0.3."""
    docs = _table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), quality_model(spark, tables_dir, docs)).alias("score"))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten or more words in every document, and items that it holds with a word put in
    between theirs (``n_near_items``, exact ones included)."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _table(spark, tables_dir, "benchmark"), slop=1)
    return found.select("doc_id", F.col("n_terms").alias("n_words"), "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def licence_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are a known licence text or carry a licence notice."""
    return licences.scan_licences(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranking.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds 1,024 of them. The vocabulary ``byte_bpe_50k.json`` lies in
    ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_prefixes(_table(spark, tables_dir, "documents"), vocabulary)
    n_tokens = tokens.tokens_of(F.col("prefix_tokens")).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 1024)
