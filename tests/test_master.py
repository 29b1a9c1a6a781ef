"""Tests for the product master, checked against hand-computed results."""

from datetime import datetime

from shelfmark.cli import main
from shelfmark.plans.master import MASTER_TABLE, most_common_paths
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.stores import FolderStore
from shelfmark.taxonomy import MCH, SDM, Taxonomy
from tests.compare import collect_sorted_tuples

LONG_AGO = datetime(1960, 1, 1)
MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)


def write_products(
    store: FolderStore, taxonomy: Taxonomy, table: str, rows: list[tuple]
) -> None:
    schema = (
        "scan_cd long, leaf string, block string, text string, updated_at timestamp_ntz"
    )
    columns = [f"leaf AS {taxonomy.leaf}", f"block AS {taxonomy.block}"]
    columns += [f"'above ' || leaf AS {name}" for name in taxonomy.ancestors]
    columns += [
        f"text AS {name}" for name in ("scan_desc", "partial_desc", "partial_desc_test")
    ]
    store.write(
        store.spark.createDataFrame(rows, schema).selectExpr(
            "scan_cd", "updated_at", *columns
        ),
        table,
        "error",
    )


def test_master_resolves_each_leaf_by_source_precedence(spark, vectoriser, tmp_path):
    store = FolderStore(spark, f"{tmp_path}/in")
    mch_labelled = [
        (1, "old", "hot", "soap", MAY),
        (1, "teas", "hot", "tea", JUNE),
        (1, "zest", "", None, JUNE),
        (2, "any", None, None, None),
        (2, "dated", None, None, LONG_AGO),
        (2, None, None, None, JUNE),
    ]
    write_products(store, MCH, MCH.labelled_table, mch_labelled)
    write_products(
        store,
        MCH,
        MCH.unlabelled_table,
        [(3, None, "hot", "tea", None), (4, None, "", "tea", MAY)],
    )
    write_products(
        store,
        SDM,
        SDM.labelled_table,
        [(2, "green", "teas", "tea", JUNE), (7, None, "new", None, None)],
    )
    write_products(
        store,
        SDM,
        SDM.unlabelled_table,
        [(5, None, "teas", "tea", MAY), (6, None, "teas", "soap", MAY)],
    )
    vectoriser.model.save(model_path := f"{tmp_path}/model")
    output_store = Outputs.under(spark, f"{tmp_path}/out").tables
    output_store.write(spark.range(1), MASTER_TABLE, "error")

    main(
        [
            "master",
            "--input",
            store.root,
            "--output",
            f"{tmp_path}/out",
            "--mch-model",
            model_path,
            "--sdm-model",
            model_path,
        ]
    )
    columns = [
        "scan_cd",
        MCH.leaf,
        MCH.ancestors[0],
        "mch_origin",
        SDM.leaf,
        SDM.ancestors[0],
        "sdm_origin",
    ]
    assert collect_sorted_tuples(output_store.read(MASTER_TABLE).select(*columns)) == [
        (1, "teas", "above teas", "filed", "hot", None, "block"),
        (2, "dated", "above dated", "filed", "green", "above green", "filed"),
        (3, "teas", "above teas", "matched", "hot", None, "block"),
        (4, None, None, "none", None, None, "none"),
        (5, "teas", "above teas", "block", "green", "above green", "matched"),
        (6, "teas", "above teas", "block", None, None, "none"),
        (7, "new", None, "block", None, None, "none"),
    ]


def test_most_common_paths_counts_nulls_and_duplicates_and_breaks_ties_nulls_last(
    frame,
):
    labelled_df = frame(
        leaf=["a", "a", "a", "b", "b", "b"],
        parent=[None, None, "p", None, "q", "q"],
        grandparent=["g", "g", "g", "a", "z", "h"],
        root=["r", "r", "r", "a", "a", None],
    )
    assert collect_sorted_tuples(most_common_paths(labelled_df)) == [
        ("a", None, "g", "r"),
        ("b", "q", "h", None),
    ]
