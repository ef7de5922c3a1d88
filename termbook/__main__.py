"""CLI entry point for ``python -m termbook`` and spark-submit."""

from termbook.cli import main

if __name__ == "__main__":
    main()
