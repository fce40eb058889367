"""Entry point for ``python -m cohortwise`` and for ``spark-submit``."""

import sys

from cohortwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
