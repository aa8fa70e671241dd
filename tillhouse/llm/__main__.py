"""CLI entry point. Run `python -m tillhouse.llm JOB --help` for usage."""

from tillhouse.cli import main
from tillhouse.llm.commands import COMMANDS

if __name__ == "__main__":
    main(commands=COMMANDS)
