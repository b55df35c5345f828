"""Run a corpus job: python -m tastemill.llm run JOB --data FOLDER --output FOLDER."""

import sys

from tastemill import cli
from tastemill.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(jobs=cli.discover_jobs(jobs)))
