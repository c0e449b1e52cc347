"""From raw documents to a training mixture: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import contamination, mixing, quality, simhash, site_spread
from meterline.llm.queries import quality_model
from meterline.llm.shared import free_name
from meterline.sources.tables import stored
from meterline.session import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.3. An empty or null text is scored too."""
    return docs.where(quality.quality_score(F.col("text"), quality_model(spark, tables_dir, docs)) >= 0.3)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts; every document stays."""
    cleaned = site_spread.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, and those without an id.

    Ids are taken to be unique: rows that share one are kept or dropped together.
    """
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    found = contamination.find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.where(F.col(free_name("n_hit", docs.columns)) == 0).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents in tempered source proportions, into blocks of training text."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
