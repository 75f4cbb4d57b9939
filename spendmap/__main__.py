"""CLI entry point for ``python -m spendmap`` and ``spark-submit``."""

from spendmap.cli import main

if __name__ == "__main__":
    main()
