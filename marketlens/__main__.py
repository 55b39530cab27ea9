"""Entry point for ``python -m marketlens`` and for ``spark-submit``."""

import sys

from marketlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
