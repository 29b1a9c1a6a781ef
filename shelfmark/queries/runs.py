"""Queries for end-to-end refresh runs and their intermediate datasets and artefacts."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.concurrency import run_in_parallel
from shelfmark.operators.split import (
    Split,
    select_queries,
    leaf_balance,
    leaf_frequencies,
    union_sets,
)
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.plans.archive import build_artefact_inventory, diff_proposals
from shelfmark.plans.refresh import Refresh, publish_archived
from shelfmark.queries.inputs import (
    EARLIER_REFRESH_DATE,
    REFRESH_DATE,
    option,
    read_model,
    read_products,
    with_options,
)
from shelfmark.settings import THRESHOLD, RunSettings, preset
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.scratch import scratch_folder
from shelfmark.sources.stores import FolderStore
from shelfmark.sources.text_model import TextModel
from shelfmark.taxonomy import MCH, PATH, SDM

MCH_RUN = preset("mch", refresh_date=REFRESH_DATE)
SDM_RUN = preset("sdm", refresh_date=REFRESH_DATE)


def mch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the production mch refresh and return the published scores for all labelled rows in each query's block."""
    return _completed(spark, folder, MCH_RUN).published(MCH)


def sdm_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the production sdm refresh with the recurrent encoder and return published candidates scoring >= 0.90."""
    return _completed(spark, folder, SDM_RUN).published(SDM)


def mch_evaluate_only(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mch refresh without publishing and return the run log with its hold-out accuracy."""
    return _completed(spark, folder, MCH_RUN.but(publish=False)).log(MCH)


def sdm_evaluate_only(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sdm refresh without publishing and return the run log with its accuracy at the threshold."""
    return _completed(spark, folder, SDM_RUN.but(publish=False)).log(SDM)


def sdm_publish_full_text(spark: SparkSession, folder: str) -> DataFrame:
    """Run an sdm refresh on the full descriptions with word vectors and publish without evaluating."""
    settings = RunSettings(
        SDM, desc_type="full", threshold=THRESHOLD, refresh_date=REFRESH_DATE
    )
    return _completed(spark, folder, settings).published(SDM)


def snapshot_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the four datasets of an sdm run and return the stored snapshots for auditing."""
    return SDM.with_stored_names(
        union_sets(_build_scratch_refresh(spark, folder, SDM_RUN).snapshots)
    )


def embedded_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the text model of an mch run and return the run's four datasets with their vectors."""
    refresh = _build_scratch_refresh(spark, folder, MCH_RUN)
    refresh.check_inputs()
    _, embedded_df = run_in_parallel(spark, [refresh.save_model, refresh.embedded_sets])
    return MCH.with_stored_names(
        embedded_df.select(
            "set_name", "scan_cd", "scan_desc", "block", *PATH, "features"
        )
    )


def saved_model_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the mch text model, reload it as a downstream job would, and vectorise the unlabelled products."""
    refresh = _build_scratch_refresh(spark, folder, MCH_RUN)
    refresh.save_model()
    vectoriser = vectoriser_for(
        TextModel.load(spark, refresh.outputs.model_path(refresh.settings))
    )
    texts_df = (
        read_products(spark, folder, MCH)
        .unlabelled.select("scan_cd", "text")
        .distinct()
    )
    return MCH.with_stored_names(vectoriser.vectorise(texts_df))


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an mch run interrupted after logging its metrics, restart it, and return each artefact's row count."""
    interrupted = _build_scratch_refresh(spark, folder, MCH_RUN)
    interrupted.check_inputs()
    run_in_parallel(spark, [interrupted.save_model, interrupted.log_accuracy])
    _build_refresh(spark, folder, interrupted.settings, interrupted.outputs).run()
    return build_artefact_inventory(interrupted.outputs, [interrupted.settings]).drop(
        "refresh_date"
    )


def refresh_successive_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh mch as of mid-2024 and then on all rows, writing to one location, and return artefact row counts."""
    earlier, later = _build_successive_refreshes(spark, folder)
    earlier.run()
    later.run()
    return build_artefact_inventory(later.outputs, [earlier.settings, later.settings])


def refresh_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Run two successive mch refreshes, roll back to the first from the archive, and return the published table."""
    earlier, later = _build_successive_refreshes(spark, folder)
    earlier.run()
    later.run()
    publish_archived(later.outputs, MCH, earlier.settings.refresh_date)
    return later.outputs.published(MCH)


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff an mch run's proposals against the mid-2024 run for review before publishing."""
    return diff_proposals(*_build_successive_refreshes(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, frequency rank and training sample fraction of each sdm leaf."""
    return SDM.with_stored_names(
        leaf_frequencies(read_products(spark, folder, SDM).labelled)
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the split assignment of each labelled mch row: ``train``, ``test`` or ``unused``."""
    split = Split(read_products(spark, folder, MCH).labelled)
    split_df = union_sets(
        {"train": split.train, "test": split.held_out, "unused": split.unused}
    )
    return MCH.with_stored_names(split_df.select("scan_cd", "leaf", "set_name"))


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count training and test products per mch leaf to identify small leaves missing from either set."""
    return MCH.with_stored_names(
        leaf_balance(Split(read_products(spark, folder, MCH).labelled))
    )


def query_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unlabelled sdm rows to score: those in a block seen in training, deduplicated by ``scan_desc``."""
    products = read_products(spark, folder, SDM)
    return SDM.with_stored_names(
        select_queries(products.unlabelled, Split(products.labelled).train)
    )


def _build_refresh(
    spark: SparkSession,
    folder: str,
    settings: RunSettings,
    outputs: Outputs,
    known_before: str | None = None,
) -> Refresh:
    model = (
        read_model(spark, folder, settings.embed_type)
        if option(spark, "model")
        else None
    )
    return Refresh(
        settings,
        FolderStore(spark, folder),
        outputs,
        model=model,
        known_before=known_before,
    )


def _build_scratch_refresh(
    spark: SparkSession, folder: str, settings: RunSettings
) -> Refresh:
    return _build_refresh(
        spark,
        folder,
        with_options(spark, settings),
        Outputs.under(spark, scratch_folder(spark, "refresh")),
    )


def _build_successive_refreshes(
    spark: SparkSession, folder: str
) -> tuple[Refresh, Refresh]:
    later = _build_scratch_refresh(spark, folder, MCH_RUN)
    settings = later.settings.but(refresh_date=EARLIER_REFRESH_DATE)
    return (
        _build_refresh(
            spark, folder, settings, later.outputs, known_before=EARLIER_REFRESH_DATE
        ),
        later,
    )


def _completed(spark: SparkSession, folder: str, settings: RunSettings) -> Outputs:
    refresh = _build_scratch_refresh(spark, folder, settings)
    refresh.run()
    return refresh.outputs
