"""Entry point for ``python -m curate`` and ``spark-submit``."""

import sys

from curate.cli import main

if __name__ == "__main__":
    sys.exit(main())
