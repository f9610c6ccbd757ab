"""CLI entry point: `python -m plateflow.llm <job> <data_dir> [options]`."""

from plateflow.catalog import get_module_jobs
from plateflow.cli import main
from plateflow.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
