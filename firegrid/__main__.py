"""CLI entry point for ``python -m firegrid`` and ``spark-submit``."""

import sys

from firegrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
