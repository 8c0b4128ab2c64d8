"""Helpers for inspecting a DataFrame's physical plan."""

import re
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

from pyspark.sql import DataFrame

_EXPLAIN_LOCK = Lock()


def get_coalesce_and_broadcast_steps(df: DataFrame) -> list[str]:
    """Return the plan's Coalesce and BroadcastHashJoin operators in execution order."""
    with _EXPLAIN_LOCK, redirect_stdout(StringIO()) as plan:
        df.explain()
    return re.findall(r"\b(Coalesce|BroadcastHashJoin)\b", plan.getvalue())[::-1]
