"""CLI entry point for the corpus operators: ``python -m reelwright.llm <command> <data folder> [options]``."""

import sys

from reelwright.cli import main
from reelwright.commands import get_module_commands
from reelwright.llm import queries

if __name__ == "__main__":
    sys.exit(main(offered=get_module_commands(queries)))
