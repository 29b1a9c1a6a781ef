"""Readers for a taxonomy's labelled and unlabelled product tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfmark.sources.stores import Store, require_columns
from shelfmark.taxonomy import PATH, Taxonomy

LABELLED_ROLES = ("scan_cd", "scan_desc", *PATH, "block", "text", "test_text")
UNLABELLED_ROLES = ("scan_cd", "scan_desc", "text", "block")


def stored_columns(
    taxonomy: Taxonomy, desc_type: str, roles: tuple[str, ...]
) -> list[str]:
    """Map ``roles`` to the source column names in the taxonomy's tables."""
    column_mapping = taxonomy.stored_names(desc_type)
    return [column_mapping.get(role, role) for role in roles]


def select_role_columns(
    df: DataFrame,
    table_name: str,
    taxonomy: Taxonomy,
    desc_type: str,
    roles: tuple[str, ...],
) -> DataFrame:
    """Select the source columns for ``roles``, renamed to their role names, plus ``updated_at`` if present."""
    source_cols = stored_columns(taxonomy, desc_type, roles)
    require_columns(df, table_name, source_cols)
    optional_cols = ["updated_at"] if "updated_at" in map(str.lower, df.columns) else []
    return df.select(*source_cols, *optional_cols).toDF(*roles, *optional_cols)


def updated_before(cutoff_date: Column | str) -> Column:
    """Return a predicate for rows updated before ``cutoff_date`` (``YYYY-MM-DD``); null if ``updated_at`` is null."""
    return col("updated_at") < lit(cutoff_date).cast("timestamp_ntz")


@dataclass(frozen=True)
class Products:
    """A taxonomy's two product tables, with required columns validated and renamed to their role names.

    Set ``known_before`` for a point-in-time view containing only the rows updated before that date.
    """

    store: Store
    taxonomy: Taxonomy
    desc_type: str = "partial"
    known_before: str | None = None

    @cached_property
    def labelled(self) -> DataFrame:
        return self._read(self.taxonomy.labelled_table, LABELLED_ROLES)

    @cached_property
    def unlabelled(self) -> DataFrame:
        return self._read(self.taxonomy.unlabelled_table, UNLABELLED_ROLES)

    @property
    def filed(self) -> DataFrame:
        """The labelled rows with a non-null leaf category."""
        return self.labelled.filter(col("leaf").isNotNull())

    def _read(self, table_name: str, roles: tuple[str, ...]) -> DataFrame:
        df = select_role_columns(
            self.store.read(table_name),
            table_name,
            self.taxonomy,
            self.desc_type,
            roles,
        )
        if self.known_before is None:
            return df
        return require_columns(df, table_name, ["updated_at"]).filter(
            updated_before(self.known_before)
        )
