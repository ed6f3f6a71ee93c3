"""CLI for the corpus jobs: ``python -m metatrail.llm <job> <source> [options]``."""

from metatrail.cli import discover_jobs, main
from metatrail.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
