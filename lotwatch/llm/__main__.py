"""CLI entry point for the corpus jobs: ``python -m lotwatch.llm run JOB DATA``."""

from lotwatch.catalog import discover_jobs
from lotwatch.cli import main
from lotwatch.llm import queries

if __name__ == "__main__":
    main(catalog=discover_jobs(queries))
