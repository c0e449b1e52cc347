"""Line-first cleaning: drop lines that are not prose, then documents that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import words_of

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|accept (?:all )?cookies|cookie policy|privacy policy|terms of (?:use|service)|"
    r"enable javascript|lorem ipsum|subscribe to our newsletter|click here|sign up now|share this)\b"
)
UNFINISHED = r"^(?s)(?=(?:\S+\s+){11}\S)(?!.*[.!?…:;。！？])"
SHOUTING = r"^(?=(?:[^\p{L}]*\p{L}){12})[^\p{Ll}]*$"


def word_windows(words: Column, low: Column) -> Column:
    """Sorted three-word windows of the array ``words``, one number each: the upper bits hold the words'
    hash, the lower ones (``low``, see :func:`position_bits`) the position."""
    return F.sort_array(F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(F.lit(2 ** 63 - 1) - low)
        .bitwiseOR(i.cast("long"))))


def position_bits(words: Column) -> Column:
    """The bits that positions in ``words`` need, as a mask."""
    return F.coalesce(F.conv(F.repeat(F.lit("1"), F.length(F.bin(F.size(words)))), 2, 10).cast("long"), F.lit(0))


def repeated_words(words: Column, windows: Column, low: Column) -> Column:
    """Number of ``words`` inside windows that occur more than once, from sorted :func:`word_windows`.

    Windows with equal hashes stand next to each other and are compared word by word. Should two of them differ,
    the text's windows are sorted by their words instead.
    """
    alike = lambda x, i: x.bitwiseXOR(F.get(windows, i)) <= low
    at = lambda x: x.bitwiseAND(low).cast("int")
    differ = lambda x, y: F.slice(words, at(x) + 1, 3) != F.slice(words, at(y) + 1, 3)
    mistaken = F.size(F.filter(windows, lambda x, i: alike(x, i + 1) & differ(x, F.get(windows, i + 1)))) > 0
    repeated = F.transform(F.filter(windows, lambda x, i: alike(x, i + 1) | alike(x, i - 1)), at)
    spelt = F.sort_array(F.transform(windows, lambda x: F.struct(F.slice(words, at(x) + 1, 3).alias("words"), at(x).alias("at"))))
    same = lambda x, i: F.coalesce(x["words"] == F.get(spelt, i)["words"], F.lit(False))
    exactly = F.transform(F.filter(spelt, lambda x, i: same(x, i + 1) | same(x, i - 1)), lambda x: x["at"])
    starts = F.when(mistaken, exactly).otherwise(repeated)
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(*(x + n for n in range(3)))))))


def count_of(characters: str, text: Column) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def is_bad_line(line: Column) -> Column:
    """True for navigation bars, boilerplate phrases and lines whose punctuation is not that of prose:
    many symbols, twelve or more words without a sentence mark, or capitals only."""
    return (
        (count_of(SYMBOLS, line) * 20 > F.length(line)) | (count_of(SEPARATORS, line) * 40 > F.length(line))
        | line.rlike(BOILERPLATE) | line.rlike(UNFINISHED) | line.rlike(SHOUTING)
    )


def clean_lines(docs: DataFrame, most_lost: float = 0.3, least_words: int = 50,
                most_repeated: float = 0.5) -> DataFrame:
    """Judge whole documents (``doc_id``, ``text``) by their lines.

    Returns per row the text without bad lines (``clean_text``), the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (too few words, or too many of
    them in repeated three-word windows) and ``kept``: false if ``base_failed`` or if bad lines hold more
    than ``most_lost`` of the characters. A null text counts as empty, and an empty text is not kept.
    All work stays inside the row, so nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"))
    split = split.withColumn("low", position_bits(F.col("words")))
    counted = split.withColumn("windows", word_windows(F.col("words"), F.col("low"))).select(
        "doc_id", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of(SYMBOLS, F.col("text")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), F.col("windows"), F.col("low")).cast("long").alias("n_repeat_words"),
        F.filter("lines", lambda x: ~is_bad_line(x)).alias("good"),
    )
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    size = lambda lines: F.length(F.array_join(lines, ""))
    lost = size("lines") - size("good")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (lost <= most_lost * size("lines"))).alias("kept"), F.array_join("good", "\n").alias("clean_text"))
