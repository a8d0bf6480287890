"""CLI entry point for ``python -m snapshotlake`` and ``spark-submit``."""

import sys

from snapshotlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
