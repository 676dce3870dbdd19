"""CLI entry point: ``python -m nightledger --help``."""

from nightledger.cli import main

main()
