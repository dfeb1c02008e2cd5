"""CLI entry point for the text jobs: ``python -m cardsift.llm <job> <input folder> [options]``."""

from cardsift.cli import discover_jobs, main
from cardsift.llm import jobs

if __name__ == "__main__":
    main(available=discover_jobs(jobs))
