"""CLI entry point for the corpus jobs: ``python -m reelwise.llm JOB DATA_DIR [options]``."""

from reelwise.cli import main
from reelwise.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
