"""Line-based text processing jobs. Lines are tokenized by `functions.text.words`."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    length,
    lit,
    posexplode,
    size,
)

from tillhouse.functions.text import characters, words
from tillhouse.operators import lists
from tillhouse.operators.placement import materialize
from tillhouse.operators.selections import select_by_conditions
from tillhouse.sinks.files import save_text
from tillhouse.sources.documents import Lines, NumberedLines
from tillhouse.sources.lines import AllFeeds, SideFile

log = logging.getLogger(__name__)

STOP_WORDS = SideFile("stop_words.txt")
StopWordLines = Annotated[DataFrame, STOP_WORDS]


def word_count(lines: Lines) -> DataFrame:
    """Count the occurrences of each word. Counts are partially aggregated before the shuffle."""
    tokens = lines.select(explode(words("line")).alias("word"))
    return tokens.groupBy("word").agg(count("*").alias("n_times"))


def word_count_without(
    lines: Lines, stop_words: StopWordLines, output: str
) -> DataFrame:
    """Count words, excluding stop words, and save the counts as (word,count) text lines.

    Stop words are anti-joined after aggregation, so each distinct word is looked up only once.
    """
    stop_tokens = stop_words.select(explode(words("line")).alias("word"))
    counts = materialize(word_count(lines).join(stop_tokens, "word", "left_anti"))
    save_text(counts, format_string("(%s,%d)", "word", "n_times"), output)
    return counts


def frequent_word_characters(lines: Lines, threshold: int = 2) -> DataFrame:
    """Count the characters in the distinct words that occur at least `threshold` times."""
    return (
        word_count(lines)
        .filter(col("n_times") >= threshold)
        .select(explode(characters("word")).alias("char_text"))
        .groupBy("char_text")
        .agg(count("*").alias("n_times"))
    )


def line_word_lists(lines: NumberedLines) -> DataFrame:
    """Tokenize each line into an array of words."""
    return lines.select("doc_id", "line_no", words("line").alias("words"))


def line_tokens(lines: NumberedLines) -> DataFrame:
    """Return one row per word, with its 1-based position and the word count of its line."""
    tokens = (
        line_word_lists(lines)
        .withColumn("line_words", size("words"))
        .select(
            "doc_id",
            "line_no",
            "line_words",
            posexplode("words").alias("index", "word"),
        )
    )
    word_no = (col("index") + 1).alias("word_no")
    return tokens.select("doc_id", "line_no", word_no, "word", "line_words")


def keyword_lines(
    lines: NumberedLines, either: Sequence[str] = ("with", "que"), without: str = "the"
) -> DataFrame:
    """Return two selections: lines containing any of `either`, and lines missing `without`."""
    line = col("line")
    conditions = {
        "either": reduce(
            or_, (line.contains(keyword) for keyword in either), lit(False)
        ),
        "without": ~line.contains(without),
    }
    counts = lines.agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    log.info("lines per selection: %s", str(counts.first().asDict()))
    return select_by_conditions(lines, conditions)


def concatenated_pieces(lines: AllFeeds) -> DataFrame:
    """Concatenate each file's lines into numbered chunks, which scales to files of any length."""
    return lists.build_list_chunks(
        lines,
        keys=["file_path"],
        order=["line_no"],
        text=col("line"),
        separator="",
        totals=[
            count("*").alias("n_lines"),
            F.sum(size(words("line"))).alias("n_words"),
        ],
        piece_no=expr(f"line_no DIV {lists.PIECE_ROWS}"),
    )


def concatenate_files(lines: AllFeeds) -> DataFrame:
    """Concatenate each file's lines into one string, with its line, character and word counts."""
    chunks = concatenated_pieces(lines)
    return chunks.groupBy("file_path").agg(
        lists.concat_chunks("").alias("joined_text"),
        F.sum("n_lines").alias("n_lines"),
        F.sum(length("text")).alias("n_chars"),
        F.sum("n_words").alias("n_words"),
    )
