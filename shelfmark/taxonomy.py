"""Category taxonomies and the canonical column names that the library uses for them.

Operators never reference taxonomy-specific column names. They use these canonical names:

=============================================  =========================================================
``scan_cd``                                    product key; a product may have several rows
``scan_desc``                                  till description
``text``                                       the description to vectorise
``test_text``                                  supplier description, used when the product is held out
``leaf``, ``parent``, ``grandparent``, ``root``  the category path, from leaf to root
``block``                                      blocking key; products are only compared within a block
``updated_at``                                 timestamp of this version of the product
=============================================  =========================================================
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

ANCESTORS = ("parent", "grandparent", "root")
PATH = ("leaf", *ANCESTORS)
DESC_TYPES = ("partial", "full")


@dataclass(frozen=True)
class Taxonomy:
    """A four-level category hierarchy, defined by its level columns and its blocking key column."""

    name: str
    leaf: str
    ancestors: tuple[str, str, str]
    block: str

    @property
    def labelled_table(self) -> str:
        return f"{self.name}_train_test_nlp"

    @property
    def unlabelled_table(self) -> str:
        return f"{self.name}_predictionset_nlp"

    @property
    def product_tables(self) -> tuple[str, str]:
        return self.labelled_table, self.unlabelled_table

    @property
    def log_table(self) -> str:
        return f"nlp_training_output_{self.name}"

    @property
    def candidates_table(self) -> str:
        return f"cos_sim_res_{self.name}"

    @property
    def levels(self) -> dict[str, str]:
        """Mapping from each category level to its stored column name."""
        return dict(zip(PATH, (self.leaf, *self.ancestors), strict=True))

    def stored_names(self, desc_type: str = "partial") -> dict[str, str]:
        """Map canonical column names to stored column names, where the two differ."""
        return {
            **self.levels,
            "block": self.block,
            "text": f"{desc_type}_desc",
            "test_text": f"{desc_type}_desc_test",
        }

    def with_stored_names(self, df: DataFrame, desc_type: str = "partial") -> DataFrame:
        """Rename canonical columns to the names used in the product tables."""
        return df.withColumnsRenamed(self.stored_names(desc_type))


# Column names of the two taxonomies. Each uses the product's leaf category in the other as its blocking key.
MCH = Taxonomy(
    name="mch",
    leaf="category_l3_mch0",
    ancestors=("category_l2_mch1", "category_l1_mch2", "category_l0_mch3"),
    block="sdm_fl_desc",
)
SDM = Taxonomy(
    name="sdm",
    leaf="category_l4_sdmfl",
    ancestors=("category_sdmcat", "category_sdmcky", "category_sdmdept"),
    block="category_l3_mch0",
)
TAXONOMIES = (MCH, SDM)
