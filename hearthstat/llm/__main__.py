"""``python -m hearthstat.llm JOB DATA_DIR [options]``."""

from hearthstat import cli
from hearthstat.catalog import discover_jobs
from hearthstat.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=discover_jobs(jobs))
