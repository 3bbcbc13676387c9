"""CLI entry point for `python -m lakemart` and `spark-submit`."""

from lakemart.cli import main

if __name__ == "__main__":
    main()
