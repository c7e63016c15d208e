"""Command-line entry point for the corpus jobs: ``python -m lossframe.llm JOB DATA_DIR``."""

from lossframe import cli
from lossframe.llm import queries

if __name__ == "__main__":
    cli.main(areas=[queries])
