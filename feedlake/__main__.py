"""CLI entry point for ``python -m feedlake`` and ``spark-submit``."""

from feedlake.cli import main

main()
