import pytest

from tests.llm.corpus import corpus
from tests.support import collect_sorted_rows
from tillhouse import cli
from tillhouse.llm.commands import COMMANDS
from tillhouse.llm.queries import BYTE_TOKENIZER


def test_every_command_prints_help(capsys):
    parser = cli.build_parser(COMMANDS)
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_cli_encode_decode_round_trip(spark, tmp_path):
    texts_path, ids_path, decoded_path = (
        f"{tmp_path}/{name}.parquet" for name in ("texts", "ids", "back")
    )
    corpus(spark, [(1, "There and back.")]).write.parquet(texts_path)
    for argv in (
        ["bpe-encode", "--documents", texts_path, "--save", ids_path],
        ["bpe-decode", "--encoded", ids_path, "--save", decoded_path],
    ):
        options = cli.build_parser(COMMANDS).parse_args(
            [*argv, "--tokenizer", BYTE_TOKENIZER]
        )
        cli.run_job(spark, options)
    assert collect_sorted_rows(spark.read.parquet(decoded_path)) == [
        (1, "There and back.")
    ]
