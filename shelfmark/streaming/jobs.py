"""Streaming jobs for a taxonomy, configured with their input, output and checkpoint directories."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.operators.split import Split
from shelfmark.operators.vector_sources import Vectoriser
from shelfmark.operators.vectorise import vectoriser_for
from shelfmark.settings import THRESHOLD, RunSettings
from shelfmark.sources.buckets import Buckets
from shelfmark.sources.products import Products
from shelfmark.sources.stores import Store
from shelfmark.sources.text_model import TextModel
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming import matching, standing
from shelfmark.streaming.arrivals import catch_up, labelled_stream, unlabelled_stream
from shelfmark.taxonomy import PATH

JOB_NAMES = (
    "candidates",
    "best_matches",
    "daily_coverage",
    "query_set",
    "catalogue",
    "waiting_list",
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's ``writer``, ``checkpoint`` directory, and a ``result`` function that reads its output."""

    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]

    def catch_up(self) -> None:
        catch_up(self.writer, self.checkpoint)


class StreamJobs:
    """Factory for jobs that stream files from ``<landing>/<product table>`` and write to ``<output>/<job name>``.

    ``input_store`` provides each job's static product table, and the text model unless ``model`` is passed.
    The static table is bucketed under ``<output>/buckets`` once, and rebucketed only when its files change.
    """

    def __init__(
        self,
        settings: RunSettings,
        input_store: Store,
        landing: str,
        output: str,
        model: TextModel | None = None,
    ) -> None:
        self._model = model
        self._spark = input_store.spark
        self._settings = settings
        self._taxonomy = settings.taxonomy
        self._static = Products(input_store, settings.taxonomy, settings.desc_type)
        self._landing = landing
        self._output = output

    def candidates(self) -> StreamJob:
        """Build the job that appends candidate categories for incoming unlabelled products."""
        output_dir = f"{self._output}/candidates"
        threshold = self._settings.threshold
        writer = matching.append_candidates(
            self._unlabelled,
            self._filed,
            self._vectoriser,
            threshold,
            self._taxonomy,
            output_dir,
        )
        return self._job(
            "candidates",
            writer,
            lambda: self._spark.read.parquet(output_dir).drop("batch"),
        )

    def best_matches(self) -> StreamJob:
        """Build the job that updates each unlabelled product's best match as labelled products arrive."""
        table = self._table("best_matches", "scan_cd")
        buckets = self._by_block(
            self._static.unlabelled.select("scan_cd", "block", "text"), "unlabelled"
        )
        writer = matching.upsert_best_matches(
            self._labelled, buckets, self._vectoriser, self._taxonomy, table
        )
        return self._job("best_matches", writer, table.read)

    def daily_coverage(self) -> StreamJob:
        """Build the job that counts, per day, unlabelled rows with any match and those that meet the threshold."""
        table = self._table("daily_coverage", "update_day")
        threshold = (
            THRESHOLD if self._settings.threshold is None else self._settings.threshold
        )
        writer = matching.track_daily_coverage(
            self._unlabelled, self._filed, self._vectoriser, threshold, table
        )
        return self._job(
            "daily_coverage", writer, lambda: table.read().drop("score_sum")
        )

    def query_set(self) -> StreamJob:
        """Build the job that deduplicates incoming unlabelled rows by till description."""
        table = self._table("query_set", "scan_desc")
        train_df = Split(
            self._static.labelled, self._settings.train_fraction, self._settings.seed
        ).train
        writer = standing.maintain_query_set(
            self._unlabelled, train_df, self._taxonomy, table
        )
        return self._job("query_set", writer, table.read)

    def catalogue(self) -> StreamJob:
        """Build the job that upserts each labelled product's latest version and its vector."""
        table = self._table("catalogue", "scan_cd")
        writer = standing.maintain_vectorised_catalogue(
            self._labelled, self._vectoriser, self._taxonomy, table
        )
        return self._job("catalogue", writer, table.read)

    def waiting_list(self) -> StreamJob:
        """Build the job that queues unlabelled products until the first labelled product in their block arrives."""
        blocks = self._table("opened_blocks", "block", bucket_by="block")
        queue = self._table(
            "waiting_list",
            "scan_cd",
            self._taxonomy.block,
            bucket_by=self._taxonomy.block,
        )
        writer = standing.track_waiting_products(
            self._unlabelled, self._labelled, self._taxonomy, blocks, queue
        )
        return self._job("waiting_list", writer, queue.read)

    @property
    def _labelled(self) -> DataFrame:
        input_dir = f"{self._landing}/{self._taxonomy.labelled_table}"
        return labelled_stream(
            self._spark, input_dir, self._taxonomy, self._settings.desc_type
        )

    @property
    def _unlabelled(self) -> DataFrame:
        input_dir = f"{self._landing}/{self._taxonomy.unlabelled_table}"
        return unlabelled_stream(
            self._spark, input_dir, self._taxonomy, self._settings.desc_type
        )

    @cached_property
    def _vectoriser(self) -> Vectoriser:
        settings = self._settings
        return vectoriser_for(
            self._model
            or TextModel.read(self._static.store, settings.embed_type, settings.norm_p)
        )

    @cached_property
    def _filed(self) -> Buckets:
        return self._by_block(
            self._static.filed.select("scan_cd", *PATH, "block", "text"), "filed"
        )

    def _by_block(self, df: DataFrame, name: str) -> Buckets:
        return Buckets.kept_in(
            f"{self._output}/buckets/{name}-{self._settings.desc_type}", df, "block"
        )

    def _table(
        self, name: str, *key_cols: str, bucket_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._output}/{name}", key_cols, bucket_by=bucket_by
        )

    def _job(
        self, name: str, writer: DataStreamWriter, read_result: Callable[[], DataFrame]
    ) -> StreamJob:
        return StreamJob(writer, f"{self._output}/checkpoints/{name}", read_result)
