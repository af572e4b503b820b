"""Run as ``python -m tillworks``, or pass this file to ``spark-submit``."""

import sys

from tillworks.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
