"""CLI entry point for ``python -m indexframe`` and ``spark-submit``."""

from indexframe.cli import main

if __name__ == "__main__":
    main()
