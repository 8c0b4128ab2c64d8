"""Job configuration, and loaders that read it from files or tables."""

from landfall.config.job import FORMATS, Job, JobError
from landfall.config.job_list import (
    jobs_from_table,
    read_job_file,
    select_jobs,
    validate_jobs,
)

__all__ = [
    "FORMATS",
    "Job",
    "JobError",
    "jobs_from_table",
    "read_job_file",
    "select_jobs",
    "validate_jobs",
]
