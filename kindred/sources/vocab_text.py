"""Yesterday's vocabulary file: comma-delimited ``screen_name,word|word|...`` lines.

No header and no quoting. A trailing carriage return is dropped; the first
field is the user, the second the pipe-joined words, and further fields are
ignored. Words are null when the second field is missing, empty or ``\\N``.
Spaces and case are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARK = "\\N"


def parse_vocab_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(user, words)`` from one text line per row."""
    fields = F.split(F.regexp_replace(F.col(column), "\\r\\z", ""), ",", -1)
    words = F.try_element_at(fields, F.lit(2))
    return lines.select(
        F.try_element_at(fields, F.lit(1)).alias("user"),
        F.when(~words.isin("", NULL_MARK), words).alias("words"),
    )


def read_vocab_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the vocabulary text file(s) at ``path``."""
    return parse_vocab_lines(spark.read.text(path))


def word_pieces(words_col: str = "words"):
    """The non-empty ``|``-separated pieces of a words column, as an array."""
    return F.filter(F.split(F.col(words_col), "[|]", -1), lambda w: w != F.lit(""))
