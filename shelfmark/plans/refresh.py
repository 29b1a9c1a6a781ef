"""The refresh pipeline, which reads the two product tables and publishes candidate categories."""

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfmark.concurrency import run_in_parallel
from shelfmark.functions.scores import SCORE_COLUMN, grade
from shelfmark.operators.grouping import rebalance_for_parallelism, first_per
from shelfmark.operators.match import best_matches, scored_pairs
from shelfmark.operators.scoring import matched
from shelfmark.operators.split import Split, select_queries, build_run_sets, union_sets
from shelfmark.operators.vector_sources import Vectoriser, VectorSource
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.plans.holdout import accuracy_columns, holdout_matches
from shelfmark.settings import RunSettings
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.products import Products
from shelfmark.sources.scratch import scratch_scope
from shelfmark.sources.stores import Store
from shelfmark.sources.text_model import TextModel
from shelfmark.taxonomy import PATH, Taxonomy

logger = logging.getLogger(__name__)

CANDIDATES = "candidates"

# Columns that each dataset needs for matching, besides its vector.
MATCHING_COLUMNS = {
    "train": ("scan_cd", "block", *PATH),
    "train_sup": ("scan_cd", "block", *PATH),
    "test": ("scan_cd", "block", "leaf"),
    "pred": ("scan_cd", "scan_desc", "block"),
}


class IncompleteArchiveError(ValueError):
    """Raised when the archived candidates for a date are missing or incomplete."""


def candidate_pairs(
    queries: DataFrame,
    catalogue: DataFrame,
    source: VectorSource,
    threshold: float | None = None,
) -> DataFrame:
    """Return the labelled rows in each query's block that meet ``threshold``, with their category path and score."""
    pairs = scored_pairs(
        queries.select("scan_cd", "scan_desc", "block", source.column),
        catalogue.select("scan_cd", *PATH, "block", source.column),
        source,
        min_score=threshold,
    )
    pairs = pairs.withColumnsRenamed(dict(zip(matched(*PATH), PATH)))
    return pairs.select("scan_cd", "scan_desc", "scan_cd_matched", *PATH, SCORE_COLUMN)


def publish_archived(outputs: Outputs, taxonomy: Taxonomy, refresh_date: str) -> None:
    """Overwrite the published table with a date's archived candidates. Pass an earlier date to roll back.

    Nothing is rescored, and neither the archive nor the log changes. If the date fails validation or the copy fails,
    the published table is left unchanged.
    """
    settings = RunSettings(taxonomy, refresh_date=refresh_date)
    if not outputs.has_snapshot(settings, CANDIDATES):
        raise IncompleteArchiveError(
            f"there is no complete archive in {outputs.dated_path(settings, CANDIDATES)}"
        )
    outputs.publish(outputs.snapshot(settings, CANDIDATES), taxonomy)
    logger.info(
        "published the candidates of %s in table %s",
        refresh_date,
        taxonomy.candidates_table,
    )


class Refresh:
    """A refresh run for one taxonomy and date.

    :meth:`run` executes all steps enabled in the settings. Each step can also be called on its own and is safe to
    rerun, so a failed run can simply be retried.

    The product tables are read from ``inputs``, as is the text model unless ``model`` is passed. If ``known_before``
    is set, only rows dated before that day are used.
    """

    def __init__(
        self,
        settings: RunSettings,
        inputs: Store,
        outputs: Outputs,
        *,
        model: TextModel | None = None,
        known_before: str | None = None,
    ) -> None:
        if model and (model.embed_type, model.norm_p) != (
            settings.embed_type,
            settings.norm_p,
        ):
            raise ValueError(
                "the model's embed_type and norm_p must be those of the settings"
            )
        self.settings = settings
        self.outputs = outputs
        self._inputs = inputs
        self._model = model
        self._products = Products(
            inputs, settings.taxonomy, settings.desc_type, known_before
        )

    def run(self) -> None:
        """Archive, evaluate and score in parallel, and publish only after all of these steps succeed."""
        self.check_inputs()
        run_in_parallel(self._inputs.spark, [self.save_model, self._evaluate_and_score])
        if self.settings.publish:
            self.publish()

    def check_inputs(self) -> None:
        """Open every input table and fail if a required column is missing."""
        products = self._products
        run_in_parallel(
            self._inputs.spark,
            [
                lambda: products.labelled,
                lambda: products.unlabelled,
                lambda: self.model,
            ],
        )

    @cached_property
    def model(self) -> TextModel:
        return self._model or TextModel.read(
            self._inputs, self.settings.embed_type, self.settings.norm_p
        )

    @cached_property
    def vectoriser(self) -> Vectoriser:
        return vectoriser_for(self.model)

    @property
    def split(self) -> Split:
        return Split(
            self._products.labelled, self.settings.train_fraction, self.settings.seed
        )

    def row_sets(self) -> dict[str, DataFrame]:
        """Build the ``train``, ``train_sup``, ``test`` and ``pred`` datasets from the input tables."""
        return build_run_sets(self.split.settled(), self._products.unlabelled)

    @cached_property
    def snapshots(self) -> dict[str, DataFrame]:
        """The archived datasets, written on first access.

        Later steps read these copies, so the split is computed once and the archive shows exactly what they used.
        """
        with scratch_scope(self._inputs.spark):
            datasets = self.row_sets()
            archived = run_in_parallel(
                self._inputs.spark,
                [partial(self._archive, *item) for item in datasets.items()],
            )
        return dict(zip(datasets, archived))

    def embedded_sets(self) -> DataFrame:
        """Union all datasets, tagged by ``set_name``, with ``features`` in place of the text, for downstream tools."""
        datasets = {
            name: df.select(*MATCHING_COLUMNS[name], "text")
            for name, df in self.row_sets().items()
        }
        return self.vectoriser.vectorise(
            rebalance_for_parallelism(union_sets(datasets))
        ).drop("text")

    def save_model(self) -> None:
        settings = self.settings
        path = self.outputs.model_path(self.settings)
        self.model.save(
            path, {"taxonomy": settings.taxonomy.name, "desc_type": settings.desc_type}
        )
        logger.info("saved the text model in %s", path)

    def log_accuracy(self, source: VectorSource | None = None) -> None:
        """Append the leaf-level accuracy of the held-out products' best matches to the log."""
        settings = self.settings
        test = self.snapshots["test"]
        train = self.snapshots["train"]
        accuracy = holdout_matches(
            test, train, source or self.vectoriser, settings.threshold
        ).agg(*accuracy_columns())
        self.outputs.append_to_log(
            accuracy.withColumn("refresh_date", lit(settings.refresh_date)), settings
        )
        logger.info(
            "logged the hold-out accuracy in table %s", settings.taxonomy.log_table
        )

    def archive_candidates(self, source: VectorSource | None = None) -> None:
        """Score the queries against all labelled rows, including held-out ones, and write the dated snapshot."""
        settings = self.settings
        queries = self.snapshots["pred"]
        catalogue = self._products.labelled
        pairs = candidate_pairs(
            queries, catalogue, source or self.vectoriser, settings.threshold
        )
        self.outputs.write_snapshot(
            settings.taxonomy.with_stored_names(pairs), settings, CANDIDATES
        )
        logger.info(
            "archived the candidates in %s",
            self.outputs.dated_path(settings, CANDIDATES),
        )

    def proposals(self) -> DataFrame:
        """Return the top ``leaf`` and its score for each point-of-sale description.

        Uses this date's archived candidates if available; otherwise finds the best matches without building all pairs.
        """
        settings = self.settings
        if self.outputs.has_snapshot(settings, CANDIDATES):
            pairs = self.outputs.snapshot(settings, CANDIDATES).withColumnRenamed(
                settings.taxonomy.leaf, "leaf"
            )
            pairs = pairs.dropna(subset=["scan_desc", "leaf"])
            matches = first_per(
                pairs, ["scan_desc"], [grade().desc(), "scan_cd_matched", "leaf"]
            )
        else:
            queries = select_queries(
                self._products.unlabelled, self.split.train
            ).dropna(subset=["scan_desc"])
            catalogue = self._products.filed.select("scan_cd", "leaf", "block", "text")
            matches = best_matches(
                queries,
                catalogue,
                self.vectoriser,
                per=["scan_desc"],
                min_score=settings.threshold,
            )
        return matches.withColumnRenamed("leaf_matched", "leaf").select(
            "scan_desc", "leaf", SCORE_COLUMN
        )

    def publish(self) -> None:
        """Overwrite the published table with this run's archived candidates."""
        publish_archived(
            self.outputs, self.settings.taxonomy, self.settings.refresh_date
        )

    def _evaluate_and_score(self) -> None:
        spark = self._inputs.spark
        settings = self.settings
        step_flags = {
            self.log_accuracy: settings.evaluate,
            self.archive_candidates: settings.publish,
        }
        steps = [step for step, is_enabled in step_flags.items() if is_enabled]
        snapshots, source = run_in_parallel(
            spark, [lambda: self.snapshots, lambda: self.vectoriser]
        )
        with scratch_scope(spark):
            if len(steps) > 1:
                source = source.prepared_for(
                    self._products.labelled, snapshots["test"], snapshots["pred"]
                )
            run_in_parallel(spark, [partial(step, source) for step in steps])

    def _archive(self, name: str, df: DataFrame) -> DataFrame:
        settings = self.settings
        renamed_df = settings.taxonomy.with_stored_names(df, settings.desc_type)
        snapshot = self.outputs.write_snapshot(renamed_df, settings, name)
        logger.info("archived %s in %s", name, self.outputs.dated_path(settings, name))
        return snapshot.toDF(*df.columns)
