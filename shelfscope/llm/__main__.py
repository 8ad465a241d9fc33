"""Command-line entry point for the corpus jobs: ``python -m shelfscope.llm --help``."""

from shelfscope.cli import main
from shelfscope.llm import jobs
from shelfscope.registry import find_module_jobs

if __name__ == "__main__":
    main(available=find_module_jobs(jobs))
