"""CLI entry point for ``python -m campaignmart`` and ``spark-submit``."""

import sys

from campaignmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
