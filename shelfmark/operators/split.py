"""Build the training, test and prediction datasets for a run."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from shelfmark.functions.draws import SEED, is_in_hash_sample
from shelfmark.operators.grouping import (
    anti_join,
    first_per,
    semi_join,
    union_all,
    with_running_total,
)
from shelfmark.settings import TRAIN_FRACTION
from shelfmark.sources.scratch import materialise
from shelfmark.taxonomy import PATH

LABELLED_COLUMNS = ("scan_cd", "scan_desc", *PATH, "block", "text")

# Sort order for choosing one representative among products that share a till description.
REPRESENTATIVE_ORDER = ("scan_cd", "block", "text")


@dataclass(frozen=True)
class Split:
    """A deterministic split of labelled rows into training and held-out products.

    Every leaf uses the same sampling fraction, so sampling by product samples each leaf at that rate without a leaf
    lookup table. Splitting by product also prevents revisions of a training product from leaking into the test set.
    """

    labelled: DataFrame
    fraction: float = TRAIN_FRACTION
    seed: int = SEED
    # Columns that identify each table in a unioned input. Each table is split independently.
    within: Sequence[str] = ()
    # Rows of sampled products that have no leaf in any row, once materialised by :meth:`settled`.
    never_filed: DataFrame | None = None

    def settled(self) -> "Split":
        """Return a copy with the anti join materialised, for jobs that read the held-out rows more than once."""
        return replace(self, never_filed=materialise(self._never_filed, "never-filed"))

    @property
    def is_drawn(self) -> Column:
        return is_in_hash_sample("scan_cd", self.fraction, self.seed)

    @property
    def is_train(self) -> Column:
        return col("leaf").isNotNull() & self.is_drawn

    @property
    def train(self) -> DataFrame:
        """Rows that belong to a sampled product and have a non-null leaf."""
        return self.labelled.filter(self.is_train)

    @property
    def held_out(self) -> DataFrame:
        """All rows of products with no training row: those not sampled, and those with no leaf in any row."""
        return self.labelled.filter(~self.is_drawn).unionByName(self._never_filed)

    @property
    def test(self) -> DataFrame:
        """Held-out rows with the supplier text, which is the text that unlabelled products have."""
        return use_supplier_text(self.held_out)

    @property
    def unused(self) -> DataFrame:
        """Null-leaf rows of training products, which are in neither the training nor the held-out set."""
        return semi_join(
            self._drawn_without_leaf, self.train, [*self.within, "scan_cd"]
        )

    @property
    def _never_filed(self) -> DataFrame:
        if self.never_filed is not None:
            return self.never_filed
        return anti_join(
            self._drawn_without_leaf, self.train, [*self.within, "scan_cd"]
        )

    @property
    def _drawn_without_leaf(self) -> DataFrame:
        return self.labelled.filter(col("leaf").isNull() & self.is_drawn)


def use_supplier_text(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("text", col("test_text"))


def filter_eligible_rows(unlabelled: DataFrame, train: DataFrame) -> DataFrame:
    """Return the unlabelled rows whose block appears in the training set."""
    return semi_join(unlabelled, train, ["block"])


def select_queries(unlabelled: DataFrame, train: DataFrame) -> DataFrame:
    """Deduplicate eligible rows by till description, treating null descriptions as one group."""
    eligible = filter_eligible_rows(
        unlabelled.select("scan_cd", "scan_desc", "text", "block"), train
    )
    return first_per(eligible, ["scan_desc"], REPRESENTATIVE_ORDER)


def build_run_sets(split: Split, unlabelled: DataFrame) -> dict[str, DataFrame]:
    """Return the four datasets of a run, keyed by name.

    ``train_sup`` and ``test`` both contain the held-out rows. ``train_sup`` uses the retailer text, to complete the
    catalogue after evaluation, and ``test`` uses the supplier text, for evaluation. ``pred`` holds the rows to score.
    """
    held_out = split.held_out
    return {
        "train": split.train.select(*LABELLED_COLUMNS),
        "train_sup": held_out.select(*LABELLED_COLUMNS),
        "test": use_supplier_text(held_out).select(*LABELLED_COLUMNS),
        "pred": select_queries(unlabelled, split.train),
    }


def union_sets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union the datasets into one DataFrame, tagging each row with its ``set_name``."""
    return union_all(
        df.select(lit(name).alias("set_name"), "*") for name, df in datasets.items()
    )


def current_rows(df: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the latest row per product. Null timestamps count as oldest, and ``tie_breakers`` resolve equal ones."""
    return first_per(df, ["scan_cd"], [desc_nulls_last("updated_at"), *tie_breakers])


def leaf_frequencies(
    labelled: DataFrame, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return the row count, sampling fraction and frequency rank of each leaf (the strata of the split)."""
    order = [desc("n_rows"), asc("leaf")]
    counts = (
        labelled.dropna(subset=["leaf"]).groupBy("leaf").agg(count("*").alias("n_rows"))
    )
    partitioned = counts.repartitionByRange(*order).withColumns(
        {"range": spark_partition_id(), "n_leaves": lit(1)}
    )
    ranked = with_running_total(partitioned, "n_leaves", [], col("range"), order)
    return ranked.select(
        "leaf",
        "n_rows",
        lit(float(fraction)).alias("fraction"),
        (col("preceding") + 1).alias("frequency_rank"),
    )


def leaf_balance(split: Split) -> DataFrame:
    """Count the training and test products in each leaf.

    A leaf cannot be predicted if ``n_train`` is zero, and cannot be evaluated if ``n_test`` is zero.
    """
    products = (
        split.labelled.select("leaf", "scan_cd").dropna(subset=["leaf"]).distinct()
    )
    return products.groupBy("leaf").agg(
        count_if(split.is_drawn).alias("n_train"),
        count_if(~split.is_drawn).alias("n_test"),
        (count_if(split.is_drawn) / count("*")).alias("train_share"),
    )
