"""Entry point for ``python -m dipwatch``."""

import sys

from dipwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
