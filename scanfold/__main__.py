"""CLI entry point: run ``python -m scanfold``, or pass this file to ``spark-submit``."""

import sys

from scanfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
