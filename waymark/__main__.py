"""Command-line entry point: ``python -m waymark --help``."""

from waymark.cli import main

main()
