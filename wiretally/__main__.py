"""The entry point for ``python -m wiretally`` and ``spark-submit``."""

import sys

from wiretally.cli import main

if __name__ == "__main__":
    sys.exit(main())
