"""`python -m wardstar.llm JOB DATA_DIR` runs one job on a corpus directory."""

import sys

from wardstar.cli import main
from wardstar.jobs import find_jobs_in_modules
from wardstar.llm import corpus

if __name__ == "__main__":
    sys.exit(main(jobs=find_jobs_in_modules(corpus)))
