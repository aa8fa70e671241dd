from tests.support import feed, collect_sorted_rows, read_text_lines, write_files
from tillhouse.operators.lists import PIECE_ROWS
from tillhouse.sources.documents import NUMBERED_LINES
from tillhouse.text import words


def test_stop_words_match_whole_words_and_counts_are_saved(spark, tmp_path):
    lines = feed(spark, ["5,Tea Room", "7,Tea  Room", "5,Tea a\r"])
    stop_words = feed(spark, ["Room Tea", ""])
    words.word_count_without(lines, stop_words, str(tmp_path / "counts"))
    assert read_text_lines(tmp_path) == ["(5,Tea,2)", "(7,Tea,1)", "(a\r,1)"]


def test_characters_are_counted_once_per_distinct_frequent_word(spark):
    counts = words.frequent_word_characters(feed(spark, ["aab aab aab bc bc d"]))
    assert collect_sorted_rows(counts) == [("a", 2), ("b", 2), ("c", 1)]


def test_splits_lines_into_word_lists_and_tokens(spark, tmp_path):
    lines = NUMBERED_LINES.read(spark, write_files(tmp_path, {"a.txt": "x y \n \nz\n"}))
    word_lists = words.line_word_lists(lines).drop("doc_id")
    assert collect_sorted_rows(word_lists) == [(1, ["x", "y"]), (2, []), (3, ["z"])]
    tokens = words.line_tokens(lines).drop("doc_id")
    assert collect_sorted_rows(tokens) == [
        (1, 1, "x", 2),
        (1, 2, "y", 2),
        (3, 1, "z", 1),
    ]


def test_keyword_lines_filters_and_logs_counts(spark, job_log):
    selected = words.keyword_lines(
        feed(spark, ["cat", "hotdog", "", "Cat"]), ["cat", "dog"], "t"
    )
    assert collect_sorted_rows(selected.select("selection", "line")) == [
        ("either", "cat"),
        ("either", "hotdog"),
        ("without", ""),
    ]
    assert "{'either': 2, 'without': 1}" in job_log.text


def test_large_file_is_split_into_bounded_chunks(spark):
    lines = spark.range(10_000, 0, -1).selectExpr(
        "'a' AS file_path", "id AS line_no", "string(id % 7) AS line"
    )
    chunks = [
        row.text
        for row in words.concatenated_pieces(lines).orderBy("piece_no").collect()
    ]
    assert "".join(chunks) == "".join(str(line_no % 7) for line_no in range(1, 10_001))
    assert max(map(len, chunks)) == PIECE_ROWS


def test_large_file_is_concatenated_from_multiple_chunks(spark):
    lines = spark.range(120_000, 0, -1).selectExpr(
        "'a' AS file_path", "id AS line_no", "string(id % 7) AS line"
    )
    expected_text = "".join(str(line_no % 7) for line_no in range(1, 120_001))
    assert collect_sorted_rows(words.concatenate_files(lines)) == [
        ("a", expected_text, 120_000, 120_000, 120_000)
    ]
