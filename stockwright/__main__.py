"""Run a job: see ``python -m stockwright --help``, or pass this file to ``spark-submit``."""

import sys

from stockwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
