"""CLI entry point for `python -m linemill` and `spark-submit`."""

import sys

from linemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
