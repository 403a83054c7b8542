"""CLI entry point for ``python -m ledgerstar`` and ``spark-submit``."""

import sys

from ledgerstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
