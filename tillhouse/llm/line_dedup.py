"""Deduplicate lines across documents to remove menus, footers, notices and other boilerplate.

Lines are exploded, normalized and hashed, and distinct documents are counted per hash. This step
shuffles only digests and positions. Each document is then joined with the positions to drop and
rebuilt from its remaining lines. No Python runs on the executors.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    lower,
    md5,
    nvl,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.tables import Corpus
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.placement import materialize, with_column_computed_once
from tillhouse.operators.ranking import first_per_group

MIN_DOCUMENTS = 3
MIN_LENGTH = 20

_WHITESPACE = " \t\n\v\f\r"


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _document_version_key(doc_id: Column, text: Column) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("text_hash")).alias(
        "version"
    )


def _get_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the `version`, `position` and 128-bit `digest` of each line that meets `min_length`."""
    text = col("text")
    versions = with_column_computed_once(
        documents.select("doc_id", "text"),
        "version",
        _document_version_key(col("doc_id"), text),
    )
    lines = versions.select(
        "version", posexplode(_split_lines(text)).alias("position", "line")
    )
    stripped = with_column_computed_once(lines, "line", btrim("line", lit(_WHITESPACE)))
    digest = unhex(md5(_ascii_lower(col("line")))).alias("digest")
    return stripped.filter(length("line") >= min_length).select(
        "version", "position", digest
    )


def _find_repeated_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the digests in at least `min_documents` documents, with `n_documents` and `keeper`.

    The first shuffle partitions by digest and document to avoid skew from very common lines. The
    second shuffles only one partial count per digest and task.
    """
    digest_documents = occurrences.select("digest", "version.doc_id").distinct()
    counts = digest_documents.groupBy("digest").agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    return counts.filter(col("n_documents") >= min_documents)


def _rebuild_documents(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return each document as a `row` struct with `n_lines`, `dropped` positions and `kept` text."""
    occurrences = materialize(_get_line_occurrences(documents, min_length))
    repeated_digests = _find_repeated_lines(occurrences, min_documents).drop(
        "n_documents"
    )
    repeated_lines = join_aggregate(occurrences, repeated_digests, ["digest"])
    duplicates = repeated_lines.filter(~col("version.doc_id").eqNullSafe(col("keeper")))
    # Materialize so that Spark knows the size: if it can be broadcast, no text is shuffled.
    dropped_positions = materialize(
        duplicates.groupBy("version").agg(collect_set("position").alias("dropped"))
    )

    rows = documents.select(
        struct("*").alias("row"), _document_version_key(col("doc_id"), col("text"))
    )
    joined = rows.join(dropped_positions, "version", "left").select(
        "row", sort_array(coalesce("dropped", array())).alias("dropped")
    )
    lines = col("lines")
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    deduplicated_text = array_join(
        transform(kept_positions, lambda position: lines[position]), "\n"
    )
    return with_column_computed_once(
        joined, "lines", _split_lines(col("row.text"))
    ).select(
        "row",
        size(lines).cast("bigint").alias("n_lines"),
        "dropped",
        when(size("dropped") > 0, deduplicated_text)
        .otherwise(col("row.text"))
        .alias("kept"),
    )


def find_repeated_lines(
    documents: Corpus, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each document's doc_id, `n_lines`, zero-based `dropped` positions and `kept` text.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least `min_length` code points and appears in at
    least `min_documents` documents, only the document with the largest id keeps its occurrences.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    Texts and lines are never truncated. Rows with the same id count as one document, so duplicate
    rows do not inflate the counts, but each still produces an output row. All null ids count as one
    document that sorts before every other. Other columns are ignored, and empty input produces
    empty output.
    """
    rebuilt = _rebuild_documents(
        documents.select("doc_id", "text"), min_documents, min_length
    )
    return rebuilt.select(
        "row.doc_id", "n_lines", "dropped", nvl("kept", lit("")).alias("kept")
    )


def drop_repeated_lines(
    documents: Corpus, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Rewrite `text` without the lines that `find_repeated_lines` drops.

    All rows and columns are preserved, and `n_chars` is recomputed for modified rows. Other rows,
    including those with a null text, are unchanged.
    """
    row = col("row").withField("text", col("kept"))
    if "n_chars" in documents.columns:
        updated_n_chars = when(size("dropped") > 0, length("kept"))
        row = row.withField("n_chars", updated_n_chars.otherwise(col("row.n_chars")))
    rebuilt = _rebuild_documents(documents, min_documents, min_length)
    return rebuilt.select(row.alias("row")).select("row.*")


def list_repeated_lines(
    documents: Corpus, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """List the lines that `find_repeated_lines` treats as boilerplate, to help tune its thresholds.

    Returns one row per key: the `line` as it first appears in the document that keeps it, that
    document's id as `keeper`, and `n_documents`. If several texts share that id, the line is chosen
    by lowest position, then by sort order. Nulls and duplicate rows are handled as in
    `find_repeated_lines`.
    """
    texts = documents.select("doc_id", "text")
    occurrences = materialize(_get_line_occurrences(texts, min_length))
    repeated_lines = join_aggregate(
        occurrences, _find_repeated_lines(occurrences, min_documents), ["digest"]
    )
    retained_lines = repeated_lines.filter(
        col("version.doc_id").eqNullSafe(col("keeper"))
    )
    occurrence = struct("position", "digest", "n_documents")
    retained_positions = materialize(
        retained_lines.groupBy("version").agg(collect_set(occurrence).alias("places"))
    )

    versions = texts.select("text", _document_version_key(col("doc_id"), col("text")))
    keeper_documents = with_column_computed_once(
        versions.join(retained_positions, "version"), "lines", _split_lines(col("text"))
    )
    line_structs = transform(
        "places", lambda entry: entry.withField("line", col("lines")[entry.position])
    )
    lines = keeper_documents.select(
        col("version.doc_id").alias("keeper"), inline(line_structs)
    )
    first_occurrences = first_per_group(lines, ["digest"], ["position", "line"])
    return first_occurrences.select("line", "keeper", "n_documents")
