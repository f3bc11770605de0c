"""Entry point for ``python -m seasongap`` and spark-submit."""

import sys

from seasongap.cli import main

if __name__ == "__main__":
    sys.exit(main())
