"""Entry point for ``python -m quadrille`` and ``spark-submit``."""

import sys

from quadrille.cli import main

if __name__ == "__main__":
    sys.exit(main())
