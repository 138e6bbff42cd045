"""CLI entry point for ``python -m telegrid`` and ``spark-submit``."""

from telegrid.cli import main

if __name__ == "__main__":
    main()
