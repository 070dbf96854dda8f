"""Entry point for ``python -m mailweave`` and ``spark-submit``."""

import sys

from mailweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
