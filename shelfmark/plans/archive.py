"""Reports on the archived outputs of past refresh runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from shelfmark.concurrency import run_in_parallel
from shelfmark.operators.grouping import union_all
from shelfmark.plans.refresh import CANDIDATES, MATCHING_COLUMNS, Refresh
from shelfmark.settings import RunSettings
from shelfmark.sources.outputs import Outputs


def build_artefact_inventory(
    outputs: Outputs, runs: Sequence[RunSettings]
) -> DataFrame:
    """Return ``artefact, refresh_date, n_rows`` for every output of the completed ``runs`` of one taxonomy.

    The published table is listed under the last run, because each run overwrites it.
    """
    taxonomy = runs[-1].taxonomy
    latest_date = runs[-1].refresh_date
    log = outputs.log(taxonomy)
    artefacts = {("candidates_table", latest_date): outputs.published(taxonomy)}
    for run in runs:
        artefacts["metrics", run.refresh_date] = log.filter(
            col("refresh_date") == run.refresh_date
        )
        artefacts["candidates_snapshot", run.refresh_date] = outputs.snapshot(
            run, CANDIDATES
        )
        artefacts.update(
            {
                (name, run.refresh_date): outputs.snapshot(run, name)
                for name in MATCHING_COLUMNS
            }
        )
    return union_all(
        df.agg(
            lit(name).alias("artefact"),
            lit(refresh_date).alias("refresh_date"),
            count("*").alias("n_rows"),
        )
        for (name, refresh_date), df in artefacts.items()
    )


def diff_proposals(earlier: Refresh, later: Refresh) -> DataFrame:
    """Return the till descriptions whose top proposed leaf was ``added``, ``dropped`` or ``moved`` between two runs.

    Compares descriptions rather than products, since a description's representative product may differ between runs.
    """
    before, after = run_in_parallel(
        later.outputs.tables.spark, [earlier.proposals, later.proposals]
    )
    change = (
        when(col("previous_leaf").isNull(), "added")
        .when(col("leaf").isNull(), "dropped")
        .when(col("leaf") != col("previous_leaf"), "moved")
    )
    joined = after.join(
        before.toDF("scan_desc", "previous_leaf", "previous_score"), "scan_desc", "full"
    )
    return later.settings.taxonomy.with_stored_names(
        joined.withColumn("change", change).dropna(subset=["change"])
    )
