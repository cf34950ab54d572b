"""CLI entry point for ``python -m factlake`` and ``spark-submit``."""

import sys

from factlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
