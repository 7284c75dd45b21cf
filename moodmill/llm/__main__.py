"""Run one corpus job on a folder of tables: ``python -m moodmill.llm <job> --data-dir <tables>``."""

from moodmill.cli import run_job_cli, get_module_jobs
from moodmill.llm import jobs

if __name__ == "__main__":
    run_job_cli("moodmill.llm", get_module_jobs(jobs))
