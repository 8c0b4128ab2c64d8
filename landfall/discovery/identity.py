"""Track a logical file across renames (same hash, new name) and redeliveries (same name, new hash)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from landfall.functions.files import EMPTY_CONTENT_HASH
from landfall.operators.components import find_component_roots
from landfall.operators.joins import lookup_join
from landfall.runtime import checkpoint
from landfall.sources import visible_files


def find_identity_groups(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group all known content hashes into connected components, where hashes are linked by shared file names.

    The empty content hash is excluded because every marker file shares it. Instead of pairing all hashes
    of a file name, each is mapped to the smallest one, the name's anchor. Only hashes with multiple names
    create edges between anchors, so the graph stays small no matter how often a name is redelivered.
    """
    key_cols = ["file_name", "content_hash"]
    pairs = visible_files(files).select(*key_cols).unionByName(ledger.select(*key_cols))
    pairs = checkpoint(
        pairs.distinct().filter(col("content_hash") != EMPTY_CONTENT_HASH)
    )
    anchors = pairs.groupBy("file_name").agg(F.min("content_hash").alias("anchor"))
    anchored_pairs = lookup_join(
        pairs, anchors, ["file_name"], "inner", spread_by="content_hash"
    )
    hashes = checkpoint(
        anchored_pairs.groupBy("content_hash").agg(
            expr("min(anchor) as node"),
            expr("min(anchor) < max(anchor) as is_link"),
            # Count each file name only once, on its anchor hash.
            expr("count_if(anchor = content_hash) as names"),
        )
    )
    edges = lookup_join(
        anchored_pairs,
        hashes.filter("is_link"),
        ["content_hash"],
        "inner",
        spread_by="file_name",
    )
    roots = find_component_roots(edges.select("anchor", "node"))
    members = lookup_join(hashes, roots, ["node"], "left", spread_by="content_hash")
    members = members.withColumn("group_hash", coalesce("root", "node"))
    sizes = members.groupBy("group_hash").agg(
        count("*").alias("group_hashes"), F.sum("names").alias("group_names")
    )
    return lookup_join(
        members, sizes, ["group_hash"], "inner", spread_by="content_hash"
    ).select("content_hash", "group_hash", "group_hashes", "group_names")
