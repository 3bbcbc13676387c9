"""Entry point for the corpus CLI, run with `python -m lakemart.llm` or `spark-submit`."""

from lakemart.llm.cli import main

if __name__ == "__main__":
    main()
