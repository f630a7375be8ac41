"""Run a corpus job from the command line."""

from cartwheel.catalog import discover_jobs
from cartwheel.cli import main
from cartwheel.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
