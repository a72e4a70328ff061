"""CLI entry point for ``python -m silverpay`` and spark-submit."""

from silverpay.cli import main

if __name__ == "__main__":
    main()
