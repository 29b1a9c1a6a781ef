"""Convert descriptions to unit-length vectors.

:func:`vectoriser_for` chooses between two equivalent strategies based on the size of the text model. A model within
the broadcast limit is broadcast to the executors, which avoids a shuffle. A larger model remains a table and is joined
to the words of each distinct description.
"""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
)

from shelfmark.functions.text import tokens
from shelfmark.functions.vectors import vector_mean
from shelfmark.operators.arrays import as_lists
from shelfmark.operators.encoders import (
    ENCODERS,
    Encoder,
    WordSequences,
    normalise_rows,
)
from shelfmark.operators.grouping import lookup_join, union_all
from shelfmark.operators.lemmas import (
    split_into_word_pieces,
    explode_lemma_embeddings,
    apply_per_distinct_text,
)
from shelfmark.operators.lexicon import (
    broadcast_lexicon,
    lexicon_fits_broadcast,
    look_up,
)
from shelfmark.operators.matrices import DenseVectors
from shelfmark.operators.network import NetworkVectoriser, distribute_onnx_model
from shelfmark.operators.vector_sources import (
    FIELDS,
    PerTextVectoriser,
    Vectoriser,
    VectorLoader,
)
from shelfmark.sources.text_model import TextModel


class ModelVectoriser(Vectoriser):
    """A vectoriser that looks up word embeddings in the model's tables and pools them with a built-in encoder."""

    dimensions: int

    def __init__(self, model: TextModel) -> None:
        self.model = model
        self.norm_p = model.norm_p

    @abstractmethod
    def with_words(self, df: DataFrame) -> DataFrame:
        """Add the encoder's input column, ``words``, in the format that :meth:`word_reader` expects."""

    @abstractmethod
    def word_reader(self) -> Callable[[pa.Array], WordSequences]:
        """Return the function that unpacks a ``words`` column inside a task."""

    @cached_property
    def weights(self) -> dict[str, np.ndarray]:
        """The encoder's square weight matrices, keyed by name. There are at most three."""
        _, names = ENCODERS[self.model.embed_type]
        if not names:
            return {}
        dim = self.dimensions
        valid_df = self.model.encoder_weights.filter(
            col("matrix_name").isin(*names) & (size("weights") == dim**2)
        )
        matrices = {
            row.matrix_name: np.reshape(row.weights, (dim, dim))
            for row in valid_df.take(len(names))
        }
        if len(matrices) < len(names):
            raise ValueError(
                f"encoder_weights must hold one {dim} x {dim} matrix for each of {names}"
            )
        return matrices

    @property
    def encoder(self) -> Encoder:
        encode_fn, _ = ENCODERS[self.model.embed_type]
        return partial(encode_fn, **self.weights)


class BroadcastVectoriser(ModelVectoriser):
    """Tokenises in the JVM, then looks up and pools whole Arrow batches against a broadcast copy of the model."""

    def __init__(self, model: TextModel) -> None:
        super().__init__(model)
        self._broadcast: Broadcast | None = None
        self._lock = Lock()

    @property
    def _lexicon(self) -> Broadcast:
        """The lexicon, broadcast lazily and only once, even if several jobs are built concurrently."""
        with self._lock:
            self._broadcast = self._broadcast or broadcast_lexicon(self.model)
            return self._broadcast

    @cached_property
    def dimensions(self) -> int:
        return self._lexicon.value.table.shape[1]

    def with_words(self, df: DataFrame) -> DataFrame:
        return df.withColumn("words", tokens("text"))

    def word_reader(self) -> Callable[[pa.Array], WordSequences]:
        return partial(look_up, self._lexicon)

    def vectorise(
        self,
        df: DataFrame,
        fields: Sequence[str] = ("features",),
        keep_all: bool = False,
    ) -> DataFrame:
        read_words = self.word_reader()
        encoder = self.encoder
        p = self.norm_p

        # Return an array of zero or one results per row: filtering on a nullable result would run the UDF twice.
        @arrow_udf(
            "array<struct<{}>>".format(
                ", ".join(f"{name}: {FIELDS[name]}" for name in fields)
            )
        )
        def vectorise_tokens(token_lists: pa.Array) -> pa.Array:
            words = read_words(token_lists)
            has_words = words.lengths > 0
            columns = {"n_found": pa.array(words.lengths[has_words], pa.int32())}
            if set(fields) != {"n_found"}:
                pooled = words.encode(encoder)[has_words]
                columns.update(
                    pooled=as_lists(pooled),
                    features=as_lists(normalise_rows(pooled, p)),
                )
            results = pa.StructArray.from_arrays(
                [columns[name] for name in fields], names=list(fields)
            )
            return pa.ListArray.from_arrays(
                np.cumulative_sum(has_words, dtype=np.int32, include_initial=True),
                results,
            )

        return df.select(
            "*",
            (inline_outer if keep_all else inline)(vectorise_tokens(tokens("text"))),
        )

    def task_input(self) -> Column:
        return tokens("text")

    def loader(self) -> VectorLoader:
        read_words = self.word_reader()
        encoder = self.encoder
        p = self.norm_p

        def load(token_lists: pa.Array) -> DenseVectors:
            words = read_words(token_lists)
            return DenseVectors(
                normalise_rows(words.encode(encoder), p), words.lengths > 0
            )

        return load


class JoinVectoriser(ModelVectoriser, PerTextVectoriser):
    """Joins the words of each text to the model's tables. Supports models of any size."""

    @cached_property
    def dimensions(self) -> int:
        return self.model.word_vectors.agg(F.max(size("embedding"))).first()[0] or 0

    def with_words(self, df: DataFrame) -> DataFrame:
        return apply_per_distinct_text(df, self._word_sequences)

    def word_reader(self) -> Callable[[pa.Array], WordSequences]:
        return WordSequences.from_arrow

    def pool(self, texts: DataFrame) -> DataFrame:
        if self.model.embed_type == "word":
            mean = vector_mean("embedding", self.dimensions)
            words = explode_lemma_embeddings(texts, self.model)
            return words.groupBy("text_id").agg(
                count("*").cast("int").alias("n_found"), mean.alias("pooled")
            )
        encoder = self.encoder

        @arrow_udf("array<double>")
        def encode_words(words: pa.Array) -> pa.Array:
            return as_lists(WordSequences.from_arrow(words).encode(encoder))

        sequences = self._word_sequences(texts)
        return sequences.select(
            "text_id",
            size("words").alias("n_found"),
            encode_words("words").alias("pooled"),
        )

    def _word_sequences(self, texts: DataFrame) -> DataFrame:
        """Collect the embeddings for each ``text_id`` into ``words``, ordered by position in the text."""
        if self.model.embed_type == "bert":
            lemmas = explode_lemma_embeddings(texts, self.model, "left")
            oov_lemmas = lemmas.filter(col("embedding").isNull()).drop("embedding")
            word_pieces = lookup_join(
                oov_lemmas,
                split_into_word_pieces(oov_lemmas, self.model.word_pieces),
                ["lemma"],
            )
            vectors = union_all(
                [lemmas.filter(col("embedding").isNotNull()), word_pieces]
            )
        else:
            vectors = explode_lemma_embeddings(texts, self.model).withColumn(
                "start", lit(1)
            )
        sorted_words = sort_array(collect_list(struct("pos", "start", "embedding")))
        return vectors.groupBy("text_id").agg(
            sorted_words.getField("embedding").alias("words")
        )


def vectoriser_for(model: TextModel) -> Vectoriser:
    """Return the fastest vectoriser for the model. This is a :class:`ModelVectoriser` except for ONNX models."""
    if model.embed_type == "onnx":
        return NetworkVectoriser(
            model, distribute_onnx_model(model.spark, model.network), model.norm_p
        )
    return (
        BroadcastVectoriser(model)
        if lexicon_fits_broadcast(model)
        else JoinVectoriser(model)
    )
