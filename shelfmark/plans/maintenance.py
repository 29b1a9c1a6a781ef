"""Incremental updates to stored results. All of these jobs are idempotent."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_COLUMN
from shelfmark.operators.grouping import first_per, pad_groups, semi_join, union_all
from shelfmark.operators.match import scored_pairs
from shelfmark.operators.split import Split, current_rows
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.plans.holdout import accuracy_columns, holdout_matches
from shelfmark.settings import RunSettings, is_iso_date
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.products import updated_before
from shelfmark.sources.scratch import materialise, scratch_scope
from shelfmark.sources.versioned import VersionedTable
from shelfmark.taxonomy import Taxonomy


class AssignmentTable:
    """Table of each product's current category, assignment date and previous category."""

    def __init__(self, spark: SparkSession, path: str, taxonomy: Taxonomy) -> None:
        self.table = VersionedTable(spark, path, ["scan_cd"])
        self.leaf = taxonomy.leaf

    def merge(self, assignments: DataFrame, assigned_on: str) -> None:
        """Upsert products that are new or have changed category. Unchanged products are not rewritten."""
        existing = self.table.read()
        if existing is None:
            with_previous = assignments.withColumn(
                "previous_leaf", lit(None).cast("string")
            )
        else:
            previous = existing.select("scan_cd", col(self.leaf).alias("previous_leaf"))
            with_previous = assignments.join(previous, "scan_cd", "left")
        changes = with_previous.filter(
            ~col("leaf").eqNullSafe(col("previous_leaf"))
        ).select(
            "scan_cd",
            col("leaf").alias(self.leaf),
            SCORE_COLUMN,
            lit(assigned_on).alias("assigned_on"),
            "previous_leaf",
        )
        self.table.upsert(changes)


class ProductBatch(NamedTuple):
    """A batch of rows from the labelled and unlabelled product tables."""

    labelled: DataFrame
    unlabelled: DataFrame


class CandidateTable:
    """Table of pairs of current product versions that meet a score threshold, with the labelled product's leaf."""

    PAIR = ["scan_cd", "scan_cd_matched"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        taxonomy: Taxonomy,
        vectoriser: Vectoriser,
        threshold: float,
    ):
        self.table = VersionedTable(
            spark, path, self.PAIR, deleted_without=SCORE_COLUMN
        )
        self.leaf = taxonomy.leaf
        self.vectoriser = vectoriser
        self.threshold = threshold

    def read(self) -> DataFrame:
        """Read the candidate pairs. ``carried_over`` flags those that were not rescored in the latest update."""
        carried_over = col("scored_in") < self.table.next_version() - 1
        return (
            self.table.read().withColumn("carried_over", carried_over).drop("scored_in")
        )

    def rebuild(self, batch: ProductBatch) -> None:
        """Score all pairs and overwrite the table."""
        with scratch_scope(self.table.spark):
            labelled, unlabelled = self._current(
                [table.withColumn("is_revised", lit(True)) for table in batch]
            )
            self.table.replace(self._score(unlabelled, labelled))

    def update(self, processed: ProductBatch, changes: ProductBatch) -> None:
        """Incrementally apply ``changes`` to a table built from the ``processed`` rows.

        Only the changed products and those in their blocks are deduplicated, and only pairs with a revised product are
        scored, written or deleted. A late-arriving row older than its product's current version is ignored.
        """
        histories = [
            union_all(
                [
                    old.withColumn("is_revised", lit(False)),
                    new.withColumn("is_revised", lit(True)),
                ]
            )
            for old, new in zip(processed, changes)
        ]
        with scratch_scope(self.table.spark):
            changed = self._current(
                semi_join(history, new, ["scan_cd"])
                for history, new in zip(histories, changes)
            )
            new_labelled, new_queries = (df.filter("is_revised") for df in changed)
            labelled, unlabelled = self._current(
                semi_join(
                    history, semi_join(history, other_changes, ["block"]), ["scan_cd"]
                )
                for history, other_changes in zip(
                    histories, (new_queries, new_labelled)
                )
            )
            existing = self.table.read().select(*self.PAIR)
            upserts_and_deletes = [
                self._score(new_queries, labelled),
                self._score(unlabelled.filter("NOT is_revised"), new_labelled),
                semi_join(existing, new_queries, ["scan_cd"]),
                semi_join(
                    existing,
                    new_labelled.select("scan_cd").toDF("scan_cd_matched"),
                    ["scan_cd_matched"],
                ),
            ]
            self.table.upsert(
                first_per(union_all(upserts_and_deletes), self.PAIR, [SCORE_COLUMN])
            )

    def _current(self, tables: Iterable[DataFrame]) -> list[DataFrame]:
        def materialise_latest(df: DataFrame) -> DataFrame:
            tiebreakers = [
                column
                for column in ("block", "text", "leaf", "is_revised")
                if column in df.columns
            ]
            return materialise(
                current_rows(df, tiebreakers).select("scan_cd", *tiebreakers),
                "current-rows",
            )

        return run_in_parallel(
            self.table.spark, [partial(materialise_latest, df) for df in tables]
        )

    def _score(self, unlabelled: DataFrame, labelled: DataFrame) -> DataFrame:
        pairs = scored_pairs(
            unlabelled.select("scan_cd", "block", "text"),
            labelled.dropna(subset=["leaf"]).select("scan_cd", "leaf", "block", "text"),
            self.vectoriser,
            min_score=self.threshold,
        )
        version = lit(self.table.next_version())
        return pairs.withColumnRenamed("leaf_matched", self.leaf).withColumn(
            "scored_in", version
        )


def backfill_log(
    labelled: DataFrame,
    dates: Sequence[str],
    settings: RunSettings,
    vectoriser: Vectoriser,
    outputs: Outputs,
) -> None:
    """Backfill the log with the point-in-time accuracy for ``settings`` on each date, skipping dates already logged."""
    if not all(map(is_iso_date, dates)):
        raise ValueError(f"dates must be written as YYYY-MM-DD, not {dates!r}")
    same_settings = (col("desc_type") == settings.desc_type) & (
        col("embed_type") == settings.embed_type
    )
    logged = outputs.log(settings.taxonomy).filter(
        same_settings & col("refresh_date").isin(list(dates))
    )
    missing_dates = sorted(
        set(dates)
        - {
            row.refresh_date
            for row in logged.select("refresh_date").distinct().collect()
        }
    )
    if not missing_dates:
        return

    history = labelled.withColumn("refresh_date", explode(lit(missing_dates)))
    snapshots = history.filter(updated_before(col("refresh_date")))
    split = Split(
        snapshots, settings.train_fraction, settings.seed, within=["refresh_date"]
    )
    with scratch_scope(labelled.sparkSession):
        matches = holdout_matches(
            split.test, split.train, vectoriser, settings.threshold, within=split.within
        )
        accuracies = (
            pad_groups(matches, "refresh_date", missing_dates)
            .groupBy("refresh_date")
            .agg(*accuracy_columns())
        )
        outputs.append_to_log(accuracies, settings)
