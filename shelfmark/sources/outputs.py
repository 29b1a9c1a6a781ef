"""Run outputs: published tables, date-partitioned snapshots and an accuracy log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfmark.settings import RunSettings
from shelfmark.sources import folders
from shelfmark.sources.scratch import materialise, scratch_scope
from shelfmark.sources.stores import FolderStore, Store
from shelfmark.taxonomy import Taxonomy

# Run log schema. `test_auc` actually holds accuracy; the name is kept because existing reports depend on it.
LOG_SCHEMA = "run_model_type string, desc_type string, embed_type string, test_auc float, refresh_date string"
LOG_KEY = ["run_model_type", "desc_type", "embed_type", "refresh_date"]

ORC_OPTIONS = {
    # ORC dictionary encoding takes most of a snapshot's write time and reduces its size by only 10%.
    "orc.dictionary.key.threshold": "0",
    # Some clusters disable _SUCCESS markers, which are needed to detect a complete snapshot.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class Outputs:
    """Output locations: ``tables`` holds published candidates and logs; ``archive`` is the root for dated artefacts."""

    tables: Store
    archive: str

    @staticmethod
    def under(spark: SparkSession, root: str) -> "Outputs":
        """Return output locations that share a single root directory."""
        return Outputs(FolderStore(spark, f"{root}/tables"), f"{root}/archive")

    def dated_path(self, settings: RunSettings, artefact: str) -> str:
        return f"{self.archive}/{settings.taxonomy.name}/{artefact}/refresh_date={settings.refresh_date}"

    def model_path(self, settings: RunSettings, kind: str = "model") -> str:
        return self.dated_path(
            settings, f"{kind}_{settings.embed_type}_{settings.desc_type}"
        )

    def write_snapshot(
        self, df: DataFrame, settings: RunSettings, artefact: str
    ) -> DataFrame:
        """Overwrite the ORC snapshot of ``artefact`` for the refresh date and read it back."""
        path = self.dated_path(settings, artefact)
        df.write.options(**ORC_OPTIONS).orc(path, mode="overwrite")
        folders.touch(self.tables.spark, self._seal(path))
        return self.snapshot(settings, artefact, df.schema)

    def has_snapshot(self, settings: RunSettings, artefact: str) -> bool:
        """Return whether the snapshot was fully written and still matches its recorded size."""
        spark = self.tables.spark
        path = self.dated_path(settings, artefact)
        return folders.exists(spark, f"{path}/_SUCCESS") and folders.exists(
            spark, self._seal(path)
        )

    def snapshot(
        self, settings: RunSettings, artefact: str, schema: StructType | None = None
    ) -> DataFrame:
        return self.tables.spark.read.load(
            self.dated_path(settings, artefact), format="orc", schema=schema
        )

    def publish(self, candidates_df: DataFrame, taxonomy: Taxonomy) -> None:
        self.tables.replace(candidates_df, taxonomy.candidates_table)

    def published(self, taxonomy: Taxonomy) -> DataFrame:
        return self.tables.read(taxonomy.candidates_table)

    def log(self, taxonomy: Taxonomy) -> DataFrame:
        """Return the taxonomy's run log, which is empty before the first evaluation."""
        if not self.tables.has(taxonomy.log_table):
            return self.tables.spark.createDataFrame([], LOG_SCHEMA).limit(0)
        return self.tables.read(taxonomy.log_table, LOG_SCHEMA)

    def append_to_log(self, accuracy_df: DataFrame, settings: RunSettings) -> None:
        """Upsert ``refresh_date, accuracy`` rows into the log, replacing those from earlier attempts at the same run."""
        entries_df = accuracy_df.select(
            lit(settings.taxonomy.name).alias("run_model_type"),
            lit(settings.desc_type).alias("desc_type"),
            lit(settings.embed_type).alias("embed_type"),
            col("accuracy").cast("float").alias("test_auc"),
            "refresh_date",
        )
        table_name = settings.taxonomy.log_table
        if not self.tables.has(table_name):
            self.tables.write(entries_df, table_name, "append")
            return
        with scratch_scope(self.tables.spark):
            entries_df, log_df = materialise(entries_df, "log-entries"), self.log(
                settings.taxonomy
            )
            if log_df.join(entries_df, LOG_KEY, "left_semi").isEmpty():
                self.tables.write(entries_df, table_name, "append")
            else:
                unchanged_df = log_df.join(entries_df, LOG_KEY, "left_anti")
                self.tables.replace(
                    entries_df.unionByName(unchanged_df, allowMissingColumns=True),
                    table_name,
                )

    def _seal(self, path: str) -> str:
        """Return the path of the empty marker file whose name records the directory's size."""
        return f"{path}/_{folders.size(self.tables.spark, path)}_bytes"
