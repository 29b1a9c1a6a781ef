"""Vector sources, which define how the matcher loads or computes each row's vector."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from shelfmark.functions.text import wording
from shelfmark.functions.vectors import normalise
from shelfmark.operators.grouping import union_all
from shelfmark.operators.lemmas import distinct_texts, apply_per_distinct_text
from shelfmark.operators.matrices import DenseVectors, SparseVectors
from shelfmark.sources.scratch import materialise

# Columns that a vectoriser can add: the number of vectors pooled, the pooled vector, and its normalised form.
FIELDS = {"n_found": "int", "pooled": "array<double>", "features": "array<double>"}

VectorLoader = Callable[[pa.Array], DenseVectors | SparseVectors]


class VectorSource:
    """Reads vectors of at most unit length from ``features``. Also the base class for all other sources.

    A source may compute vectors before the matcher's shuffle, after it, or inside the scoring task. Descriptions are
    far smaller than their vectors, so sources should defer this until after the shuffle where possible.
    """

    # Input column for query vectors.
    column = "features"

    @property
    def catalogue_column(self) -> str:
        """The input column for catalogue vectors."""
        return self.column

    def signature(self, df: DataFrame) -> Column:
        """Return a key that is equal for two queries, or two catalogue rows, only if they have the same vector."""
        column = self.column if self.column in df.columns else self.catalogue_column
        return wording(column) if column == "text" else col(column)

    def before_shuffle(self, df: DataFrame) -> DataFrame:
        """Add any columns that :meth:`task_input` needs and cannot compute from a single row."""
        return df

    def task_input(self) -> Column:
        """Return the per-row input expression for the scoring task. It is evaluated after the shuffle."""
        return col("features")

    def loader(self) -> VectorLoader:
        """Return the function that converts a :meth:`task_input` column to vectors. It is sent to the executors."""
        return DenseVectors.from_arrow


class TermWeights(VectorSource):
    """Reads sparse vectors from ``terms``, an array of ``(term, weight)`` structs."""

    column = "terms"

    def task_input(self) -> Column:
        return col("terms")

    def loader(self) -> VectorLoader:
        return SparseVectors.from_arrow


class Vectoriser(VectorSource, ABC):
    """Computes each row's vector solely from the tokens of its ``text``."""

    column = "text"
    norm_p = 2

    @abstractmethod
    def vectorise(
        self,
        df: DataFrame,
        fields: Sequence[str] = ("features",),
        keep_all: bool = False,
    ) -> DataFrame:
        """Add the requested :data:`FIELDS`. Rows with no known word are dropped, or get nulls with ``keep_all``."""

    def prepared_for(self, *tables: DataFrame) -> "Vectoriser":
        """Return a vectoriser for repeated use on the texts in ``tables``, and only those texts."""
        return self


class PerTextVectoriser(Vectoriser):
    """Base class for expensive vectorisers that process each distinct text once and join the result back."""

    @abstractmethod
    def pool(self, texts: DataFrame) -> DataFrame:
        """Map ``text_id, text`` to ``text_id, n_found, pooled``, dropping texts with no known word."""

    def vectorise(
        self,
        df: DataFrame,
        fields: Sequence[str] = ("features",),
        keep_all: bool = False,
    ) -> DataFrame:
        def vectorise_texts(texts: DataFrame) -> DataFrame:
            return (
                self.pool(texts)
                .withColumn("features", normalise("pooled", self.norm_p))
                .select("text_id", *fields)
            )

        return apply_per_distinct_text(
            df, vectorise_texts, "left" if keep_all else "inner"
        )

    def before_shuffle(self, df: DataFrame) -> DataFrame:
        return self.vectorise(df)

    def prepared_for(self, *tables: DataFrame) -> Vectoriser:
        texts = distinct_texts(union_all(df.select("text") for df in tables))
        return _StoredTextVectors(
            materialise(self.pool(texts), "text-vectors"), self.norm_p
        )


class _StoredTextVectors(PerTextVectoriser):
    """Looks up text vectors in the materialised output of an expensive vectoriser."""

    def __init__(self, pooled: DataFrame, norm_p: int) -> None:
        self._pooled = pooled
        self.norm_p = norm_p

    def pool(self, texts: DataFrame) -> DataFrame:
        return self._pooled


class TextToVectorSource(VectorSource):
    """Source for matching query ``text`` against precomputed catalogue ``features``, such as category centroids."""

    column = "text"
    catalogue_column = "features"

    def __init__(self, vectoriser: Vectoriser) -> None:
        self.vectoriser = vectoriser

    def before_shuffle(self, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("features", "_stored")
        if not isinstance(self.vectoriser, PerTextVectoriser):
            return df
        return self.vectoriser.vectorise(df, keep_all=True)

    def task_input(self) -> Column:
        return struct(self.vectoriser.task_input().alias("text"), "_stored")

    def loader(self) -> VectorLoader:
        load_texts = self.vectoriser.loader()

        def load(inputs: pa.StructArray) -> DenseVectors:
            encoded = load_texts(inputs.field("text"))
            stored = DenseVectors.from_arrow(inputs.field("_stored"))
            if not encoded.present.any() or not stored.present.any():
                return encoded
            return DenseVectors(
                encoded.matrix + stored.matrix, encoded.present | stored.present
            )

        return load


STORED_FEATURES = VectorSource()
TERM_WEIGHTS = TermWeights()
