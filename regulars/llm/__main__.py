"""Run a corpus job from the command line: `python -m regulars.llm --help`."""

from regulars.catalog import discover_jobs
from regulars.cli import main
from regulars.llm import jobs

main(jobs=discover_jobs(jobs), program="regulars.llm")
