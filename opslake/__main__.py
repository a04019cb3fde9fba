"""CLI entry point; also the application script for spark-submit."""

from opslake.cli import main

main()
