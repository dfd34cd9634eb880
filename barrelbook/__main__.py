"""CLI entry point for ``python -m barrelbook`` and ``spark-submit``."""

import sys

from barrelbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
