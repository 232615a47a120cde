"""Run a corpus job: ``python -m stockwright.llm JOB --data-dir DIR``."""

import sys

from stockwright import cli
from stockwright.llm import queries

if __name__ == "__main__":
    sys.exit(cli.main(jobs=cli.get_module_jobs(queries)))
