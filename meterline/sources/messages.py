"""Article-view messages: a broker topic, or files holding the same columns for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import MESSAGE_SCHEMA

DEFAULT_TOPIC = "news_events"


def read_message_stream(spark: SparkSession, source: str = "kafka", path: str | None = None,
                        topic: str = DEFAULT_TOPIC, max_files_per_trigger: int | None = None,
                        **options: str) -> DataFrame:
    """Subscribe to the article-view messages as a streaming DataFrame.

    ``source="kafka"`` subscribes to ``topic`` (pass ``kafka.bootstrap.servers`` and any offsets in
    ``options``; a new query starts at the latest offsets unless ``startingOffsets`` says otherwise).
    Any file format (``"parquet"``, ``"json"``...) replays files holding the broker columns from
    ``path``, a folder or a glob, from the earliest file on.
    """
    reader = spark.readStream
    if source == "kafka":
        reader = reader.format("kafka").option("subscribe", topic)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    if path is None:
        raise ValueError("a file replay needs a path")
    reader = reader.format(source).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file stream can replay a single table file.

    The file stream source treats a plain path as a folder; a glob (the last character written as a
    one-character class) is listed as files instead.
    """
    if not path:
        raise ValueError("empty path")
    return f"{path[:-1]}[{path[-1]}]"
