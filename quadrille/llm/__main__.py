"""Entry point for ``python -m quadrille.llm`` and ``spark-submit``."""

import sys

from quadrille.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
