"""Query an exported snapshot of a data lake, and run jobs in a sandbox without modifying the original."""

from landfall.snapshot.sandbox import Sandbox
from landfall.snapshot.tables import SNAPSHOT_TIME, Snapshot

__all__ = ["SNAPSHOT_TIME", "Sandbox", "Snapshot"]
