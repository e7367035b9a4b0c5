"""Entry point for ``python -m earlybell`` and spark-submit."""

import sys

from earlybell.cli import main

if __name__ == "__main__":
    sys.exit(main())
