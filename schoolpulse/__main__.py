"""CLI entry point for ``python -m schoolpulse`` and ``spark-submit``."""

import sys

from schoolpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
