"""Command-line entry point for listing and running this package's jobs."""

from lakewright.__main__ import main
from lakewright.llm import jobs
from lakewright.plans.catalog import discover_module_jobs

if __name__ == "__main__":
    main(jobs=discover_module_jobs(jobs))
