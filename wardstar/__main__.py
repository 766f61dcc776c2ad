"""Run a job with `python -m wardstar`, or by passing this file to spark-submit."""

import sys

from wardstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
