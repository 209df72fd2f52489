"""CLI entry point for ``python -m tierwell`` and ``spark-submit``."""

import sys

from tierwell.cli import main

if __name__ == "__main__":
    sys.exit(main())
