"""Command-line interface for the corpus jobs: `python -m raceline.llm JOB DATA_DIR [options]`."""

from raceline.catalog import discover_jobs
from raceline.cli import main
from raceline.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
