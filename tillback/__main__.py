"""CLI entry point for ``python -m tillback`` and spark-submit."""

from tillback.cli import main

if __name__ == "__main__":
    main()
