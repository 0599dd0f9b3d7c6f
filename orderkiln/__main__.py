"""CLI entry point for `python -m orderkiln` and spark-submit."""

from orderkiln.cli import main

main()
