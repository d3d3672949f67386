"""Entry point for ``python -m deedworks`` and ``spark-submit``."""

import sys

from deedworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
