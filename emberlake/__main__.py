"""CLI entry point for ``python -m emberlake`` and ``spark-submit``."""

import sys

from emberlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
