"""Run a job and report which files the hash catalog let it skip and which it loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.config import Job
from landfall.functions.lineage import Run
from landfall.ingest.loader import load_job
from landfall.operators.joins import lookup_join
from landfall.operators.tallies import with_tallies
from landfall.plans.contents import deduplicate_by_content
from landfall.runtime import checkpoint
from landfall.sources import FolderLanding
from landfall.storage import Stores, taking_turn


def load_and_report_files(
    spark: SparkSession, job: Job, stores: Stores, run: Run | None = None
) -> DataFrame:
    """Run a job and return one report row per file. ``stores`` must include a catalog.

    Returns:
        Each file's current catalog entry; its ``state`` (``new``, ``changed`` or ``unchanged``);
        whether this run ``loaded`` it; and ``raw_rows``, the current raw row count for its content.
    """
    with taking_turn(stores.ledger):
        landing = FolderLanding(spark, [job], stores.catalog)
        contents_df = checkpoint(
            deduplicate_by_content(landing.inventory(), stores.ledger.read())
        )
        load_job(spark, job, stores, run, landing=landing)
        results_df = contents_df.selectExpr(
            "content_hash", "if(is_loaded, null, uri) as loaded_from"
        )
        results_df = with_tallies(results_df, {"raw_rows": stores.raw.read_columns()})
        catalog_df = landing.hashed.select("uri", "state").join(
            stores.catalog.read(), "uri"
        )
        report_df = lookup_join(
            catalog_df, results_df, ["content_hash"], "inner", spread_by="uri"
        )
        loaded = col("uri").eqNullSafe(col("loaded_from")).alias("loaded")
        catalog_columns = ("size_bytes", "modified_at", "content_hash")
        return checkpoint(
            report_df.select("uri", "state", *catalog_columns, loaded, "raw_rows")
        )
