"""Discover source files and read them as blocks of records (see `landfall.sources.blocks`)."""

from landfall.sources.folder import FolderLanding
from landfall.sources.landing import Landing, describe_files, job_files, visible_files

__all__ = ["FolderLanding", "Landing", "describe_files", "job_files", "visible_files"]
