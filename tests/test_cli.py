from pathlib import Path

import pytest

from tests.support import collect_sorted_rows, read_text_lines, write_files
from tillhouse import cli
from tillhouse.commands import COMMANDS


def run(spark, *arguments):
    cli.run_job(spark, cli.build_parser().parse_args(map(str, arguments)))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert "revenue-per-day" in parser.format_help()
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"tillhouse {name}" in capsys.readouterr().out


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in COMMANDS if f"| `{name}` |" not in jobs_doc] == []


def test_builds_report_from_headerless_files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "orders/a": "1,day,7,VOID\n2,day,8,VOID\n",
            "items/a": "1,1,5,1,20.5,20.5\n",
            "more items/a": "2,1,5,1,30,30\n3,2,5,1,1,1\n",
        },
    )
    run(
        spark,
        *("cancelled-orders", "--orders", tmp_path / "orders", "--status", "VOID"),
        *(
            "--items",
            tmp_path / "items",
            tmp_path / "more items",
            "--threshold",
            "50.5",
        ),
        *("--save", tmp_path / "out", "--save-format", "csv"),
    )
    assert "1,day,7,VOID,50.5" in read_text_lines(tmp_path / "out")
    assert not any(line.startswith("2,") for line in read_text_lines(tmp_path / "out"))


def test_upsert_orders_raw_feed_files_by_date_directory(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "base/a.csv": "1, a\n2, b\n",
            "delta/2024-03-12/a.csv": "2, newest\n",
            "delta/2024-03-11/z.csv": "2, newer\nbroken\n",
        },
    )
    run(
        spark,
        *(
            "upsert-snapshot",
            "--base",
            tmp_path / "base",
            "--delta",
            tmp_path / "delta",
        ),
        *("--output", tmp_path / "out", "--rejects", tmp_path / "rejects"),
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "1, a", "person_base"),
        (2, "2, newest", "person_delta"),
    ]
    assert spark.read.parquet(str(tmp_path / "rejects")).first().line_no == 2


def test_text_file_stream_stops_after_processing_available_input(
    spark, tmp_path, capsys
):
    input_dir = write_files(tmp_path / "inbox", {"a.log": "fine\nan error\n"})
    run(
        spark,
        *(
            "stream-error-lines",
            "--messages",
            input_dir,
            "--messages-file-format",
            "text",
        ),
        *("--folder", tmp_path / "job"),
    )
    stdout = capsys.readouterr().out
    assert "an error" in stdout and "fine" not in stdout


def test_key_value_options(spark, tmp_path, capsys):
    source = write_files(tmp_path, {"a.csv": "at\n0\n"})
    run(
        spark,
        *(
            "query-source",
            "--connector",
            "csv",
            "--options",
            f"path={source}",
            "header=true",
        ),
        *("--sql", "SELECT epoch_to_date_text(at) FROM source"),
    )
    assert "1/1/70 12:00 AM" in capsys.readouterr().out


def test_loads_custom_rule_by_import_path(spark, tmp_path, monkeypatch, capsys):
    rule_source = "def joined():\n    return lambda _, rows: [(''.join(next(rows)['page'].tolist()),)]\n"
    files = {
        "site_rules.py": f"{rule_source}trail = joined()\n",
        "in/a": "al,2,y\nbo,1,z\nal,1,x\n",
    }
    monkeypatch.syspath_prepend(write_files(tmp_path, files))
    arguments = (
        *("map-groups", "--rows", tmp_path / "in", "--rows-file-format", "csv"),
        *("--rows-schema", "client string, no int, page string", "--keys", "client"),
        *(
            "--order",
            "no",
            "--schema",
            "trail string",
            "--save",
            tmp_path / "out",
            "--rule",
        ),
    )
    run(spark, *arguments, "site_rules:trail")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("al", "xy"),
        ("bo", "z"),
    ]
    with pytest.raises(SystemExit):
        run(spark, *arguments, "site_rules:missing")
    assert "cannot load site_rules:missing" in capsys.readouterr().err
