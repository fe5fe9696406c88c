"""Entry point for ``python -m dipwatch.llm``, with one command per query."""

import sys

from dipwatch.cli import main
from dipwatch.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(jobs=QUERIES))
