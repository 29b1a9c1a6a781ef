"""Tables and settings for the pretrained text model."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfmark.concurrency import run_in_parallel
from shelfmark.sources import folders
from shelfmark.sources.stores import FolderStore, Store, require_columns

SCHEMAS = {
    "stop_words": "word string",
    "lemma_forms": "form string, lemma string",
    "word_vectors": "token string, embedding array<float>",
    "word_pieces": "piece string, embedding array<float>",
    "encoder_weights": "matrix_name string, weights array<float>",
}
DICTIONARY_TABLES = ("stop_words", "lemma_forms")

# Required tables for each embedding type: static word vectors, a recurrent encoder, an attention encoder, and a
# user-supplied ONNX model.
EMBED_TYPES = {
    "word": (*DICTIONARY_TABLES, "word_vectors"),
    "elmo": (*DICTIONARY_TABLES, "word_vectors", "encoder_weights"),
    "bert": (*DICTIONARY_TABLES, "word_vectors", "word_pieces", "encoder_weights"),
    "onnx": DICTIONARY_TABLES,
}
NETWORK_FILES = ("model.onnx", "tokenizer.json")
NORMS = (1, 2)


@dataclass(frozen=True)
class Dictionary:
    """Lookup tables for stop word removal and lemmatisation."""

    stop_words: DataFrame
    lemma_forms: DataFrame

    @staticmethod
    def read(store: Store) -> "Dictionary":
        return Dictionary(**_read_tables(store, DICTIONARY_TABLES))

    @property
    def spark(self) -> SparkSession:
        return self.stop_words.sparkSession


@dataclass(frozen=True)
class TextModel(Dictionary):
    """The tables and settings used to embed a description. Components the embedding type doesn't use are optional."""

    word_vectors: DataFrame | None = None
    word_pieces: DataFrame | None = None
    encoder_weights: DataFrame | None = None
    # Directory containing the NETWORK_FILES, for the "onnx" embedding type.
    network: str | None = None
    embed_type: str = "word"
    norm_p: int = 2

    def __post_init__(self) -> None:
        if self.norm_p not in NORMS:
            raise ValueError(f"norm_p must be one of {NORMS}, not {self.norm_p!r}")
        required = [
            *tables_for(self.embed_type),
            *(["network"] if self.embed_type == "onnx" else []),
        ]
        missing = [name for name in required if getattr(self, name) is None]
        if missing:
            raise ValueError(
                f"embed_type {self.embed_type!r} needs {', '.join(missing)}"
            )

    @staticmethod
    def read(
        store: Store,
        embed_type: str = "word",
        norm_p: int = 2,
        network: str | None = None,
    ) -> "TextModel":
        tables = _read_tables(store, tables_for(embed_type))
        return TextModel(
            **tables, network=network, embed_type=embed_type, norm_p=norm_p
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TextModel":
        """Load a model from the self-contained directory written by :meth:`save`."""
        store = FolderStore(spark, path)
        embed_type, norm_p = store.read(
            "settings", "embed_type string, norm_p int"
        ).first()
        tables = {
            name: store.read(name, SCHEMAS[name]) for name in tables_for(embed_type)
        }
        return TextModel(
            **tables,
            network=path if embed_type == "onnx" else None,
            embed_type=embed_type,
            norm_p=norm_p,
        )

    def save(self, path: str, metadata: Mapping[str, str] | None = None) -> None:
        """Save the complete model to a directory, overwriting any existing copy.

        ``metadata`` is stored with the model settings for auditing.
        """
        spark = self.spark
        store = FolderStore(self.spark, path)
        tables = {
            name: _select_stored_columns(getattr(self, name), name)
            for name in tables_for(self.embed_type)
        }
        network_files = NETWORK_FILES if self.embed_type == "onnx" else ()
        files_to_copy = {
            f"{self.network}/{name}": f"{path}/{name}" for name in network_files
        }
        source_paths = [
            *files_to_copy,
            *(file for df in tables.values() for file in df.inputFiles()[:1]),
        ]
        if any(
            folders.is_inside(spark, source_path, path) for source_path in source_paths
        ):
            raise ValueError(
                f"a model cannot be saved over {path}, from which it is being read"
            )

        settings = {
            **(metadata or {}),
            "embed_type": self.embed_type,
            "norm_p": int(self.norm_p),
        }
        tables["settings"] = spark.range(1, numPartitions=1).select(
            [lit(v).alias(k) for k, v in settings.items()]
        )
        tasks = [
            partial(store.write, df, name, "overwrite") for name, df in tables.items()
        ]
        tasks += [
            partial(folders.copy_file, spark, source, target)
            for source, target in files_to_copy.items()
        ]
        run_in_parallel(spark, tasks)

    def using(self, embed_type: str) -> "TextModel":
        """Return a copy of the model with the same tables and the given embedding type."""
        return replace(self, embed_type=embed_type)


def tables_for(embed_type: str) -> tuple[str, ...]:
    """Return the table names required by an embedding type. Raise ``ValueError`` for an unknown type."""
    if embed_type not in EMBED_TYPES:
        raise ValueError(
            f"embed_type must be one of {tuple(EMBED_TYPES)}, not {embed_type!r}"
        )
    return EMBED_TYPES[embed_type]


def _select_stored_columns(df: DataFrame, name: str) -> DataFrame:
    """Conform ``df`` to the table's schema, keeping the ``source_word`` provenance column if present."""
    provenance_ddl = ", source_word string" if "source_word" in df.columns else ""
    return df.to(StructType.fromDDL(SCHEMAS[name] + provenance_ddl))


def _read_tables(store: Store, names: tuple[str, ...]) -> dict[str, DataFrame]:
    def read_table(name: str) -> DataFrame:
        columns = StructType.fromDDL(SCHEMAS[name]).fieldNames()
        return require_columns(store.read(name), name, columns).select(*columns)

    return dict(
        zip(
            names,
            run_in_parallel(store.spark, [partial(read_table, name) for name in names]),
        )
    )
