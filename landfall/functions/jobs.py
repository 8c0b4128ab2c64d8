"""Job settings as column expressions, so one scan can process files from many jobs without a join."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    rlike,
    when,
)

from landfall.config import Job
from landfall.functions.files import (
    detect_codec,
    format_by_extension,
    format_by_magic,
    glob_regex,
    escape_regex,
    strip_compression_extension,
)


def matches_any_job(jobs: Sequence[Job], uri: Column | str) -> Column:
    """Check whether ``uri`` matches the source pattern of at least one job."""
    return (
        rlike(uri, lit("|".join(map(_job_source_regex, jobs)))) if jobs else lit(False)
    )


def matching_job_ids(jobs: Sequence[Job], uri: Column | str) -> Column:
    """Return the IDs of all jobs whose source pattern matches ``uri``."""
    matches = [when(matches_any_job([job], uri), job.job_id) for job in jobs]
    return array_compact(array(*matches).cast("array<string>"))


def per_job(
    jobs: Sequence[Job],
    get_setting: Callable[[Job], Hashable],
    build_expr: Callable[..., Column] = lit,
) -> Column:
    """Select ``build_expr(get_setting(job))`` by the row's ``job_id``, building it once per distinct setting."""
    job_ids = defaultdict(list)
    for job in jobs:
        job_ids[get_setting(job)].append(job.job_id)
    most_common, *others = sorted(job_ids, key=lambda value: -len(job_ids[value])) or [
        get_setting(Job("", "", "", "", ""))
    ]
    result = build_expr(most_common)
    for value in others:
        result = when(col("job_id").isin(job_ids[value]), build_expr(value)).otherwise(
            result
        )
    return result


def detect_job_codec(jobs: Sequence[Job], name: str, content: str) -> Column:
    """Return the codec that the row's job uses to decompress the file, or null."""

    def build_codec_expr(decompress: bool) -> Column:
        return detect_codec(name, content) if decompress else expr("string(null)")

    return per_job(jobs, lambda job: job.decompress, build_codec_expr)


def detected_format(jobs: Sequence[Job], name: str, content: str) -> Column:
    """Resolve the file format for the row's job from its override, then the extension, then the magic bytes."""

    def detect_by_extension(decompress: bool) -> Column:
        return format_by_extension(
            strip_compression_extension(name) if decompress else name
        )

    def sniff_or_raise(sniff: bool) -> Column:
        if sniff:
            return format_by_magic(content)
        return raise_error(concat(lit("cannot tell the format of "), name))

    return coalesce(
        per_job(jobs, lambda job: job.forced_format),
        per_job(jobs, lambda job: job.decompress, detect_by_extension),
        per_job(jobs, lambda job: job.sniff_format, sniff_or_raise),
    )


def _job_source_regex(job: Job) -> str:
    *folders, name = map(glob_regex, job.name_pattern.split("/"))
    subfolders = "".join(f"{folder}/" for folder in folders) or (
        "(?s:.*/)?+" if job.takes_subfolders else ""
    )
    object_lookahead = ""
    if job.source_object:
        object_lookahead = f"(?={escape_regex(job.source_object)}" + (
            ")" if job.takes_subfolders else r"\z)"
        )
    return rf"\A{escape_regex(job.source_folder)}{object_lookahead}{subfolders}(?![._]){name}\z"
