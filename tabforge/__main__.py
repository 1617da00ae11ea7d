"""CLI entry point for ``python -m tabforge`` and ``spark-submit``."""

from tabforge.cli import main

if __name__ == "__main__":
    main()
