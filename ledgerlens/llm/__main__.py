"""Entry point for ``python -m ledgerlens.llm JOB ...``."""

from ledgerlens.cli import main
from ledgerlens.llm import queries

if __name__ == "__main__":
    main(areas=[queries])
