"""CLI entry point for ``python -m masterlake`` and ``spark-submit``."""

from masterlake.cli import main

if __name__ == "__main__":
    main()
