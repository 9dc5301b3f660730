"""Entry point for ``python -m movemerit`` and ``spark-submit``."""

import sys

from movemerit.cli import main

if __name__ == "__main__":
    sys.exit(main())
