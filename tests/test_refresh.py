"""Tests for refresh runs: outputs, input validation, failure recovery and rollback."""

import datetime
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfmark.cli import main
from shelfmark.plans.refresh import CANDIDATES, Refresh, publish_archived
from shelfmark.queries import runs_sql
from shelfmark.queries.catalogue import input_audit
from shelfmark.queries.runs import MCH_RUN
from shelfmark.settings import RunSettings, preset
from shelfmark.sources.outputs import Outputs
from shelfmark.sources.scratch import checkpoint_root
from shelfmark.sources.stores import CatalogStore, FolderStore, MissingColumnError
from shelfmark.sources.text_model import tables_for
from shelfmark.taxonomy import MCH, SDM, Taxonomy
from tests.compare import assert_same_rows, rows_of, run_sql, collect_sorted_tuples

PREPARED_ARTEFACTS = {"model_word_partial", "train", "train_sup", "test", "pred"}


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs.under(spark, f"{tmp_path}/out")


@pytest.fixture
def refresh(spark, odd_folder, outputs):
    return lambda **overrides: Refresh(
        MCH_RUN.but(**overrides), FolderStore(spark, odd_folder), outputs
    )


def files_in(folder: str, pattern: str = "**/*") -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).glob(pattern)
        if path.is_file()
    }


def list_archived_artefacts(outputs: Outputs) -> set[str]:
    return {
        path.parent.name
        for path in Path(outputs.archive).glob("mch/*/refresh_date=2025-01-15")
    }


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("taxonomy", "mch"),
        ("desc_type", "short"),
        ("embed_type", "glove"),
        ("threshold", 90),
        ("train_fraction", 1.5),
        ("norm_p", 3),
        ("refresh_date", "20250115"),
        ("refresh_date", "../2025-01-15"),
        ("evaluate", "yes"),
        ("publish", 1),
    ],
)
def test_invalid_settings_are_rejected(name, value):
    with pytest.raises(ValueError, match=name):
        MCH_RUN.but(**{name: value})


def test_defaults_and_presets():
    default, sdm = RunSettings(MCH), preset("sdm")
    assert (default.evaluate, default.publish, default.refresh_date) == (
        False,
        True,
        datetime.date.today().isoformat(),
    )
    assert (sdm.embed_type, sdm.threshold, sdm.evaluate, sdm.publish) == (
        "elmo",
        0.9,
        True,
        True,
    )
    with pytest.raises(ValueError, match="taxonomy"):
        preset("other")


def test_missing_column_is_reported_before_any_write(
    spark, odd_folder, outputs, tmp_path
):
    folder = shutil.copytree(odd_folder, f"{tmp_path}/in")
    path = f"{folder}/mch_predictionset_nlp.parquet"
    pq.write_table(pq.read_table(path).drop_columns("sdm_fl_desc"), path)
    with pytest.raises(MissingColumnError, match="mch_predictionset_nlp.*sdm_fl_desc"):
        Refresh(MCH_RUN, FolderStore(spark, folder), outputs).run()
    assert not (tmp_path / "out").exists()
    with pytest.raises(MissingColumnError, match="mch_predictionset_nlp.*sdm_fl_desc"):
        input_audit(spark, folder)


def test_evaluate_and_publish_flags_are_independent(refresh, outputs):
    refresh(evaluate=False).run()
    assert list_archived_artefacts(outputs) == {*PREPARED_ARTEFACTS, CANDIDATES}
    assert not outputs.tables.has(MCH.log_table)

    candidate_paths = [
        outputs.tables.path(MCH.candidates_table),
        outputs.dated_path(MCH_RUN, CANDIDATES),
    ]
    mtimes_before = list(map(files_in, candidate_paths))
    refresh(publish=False).run()
    assert list(map(files_in, candidate_paths)) == mtimes_before
    assert outputs.log(MCH).count() == 1


def test_failed_run_publishes_nothing_and_can_be_retried(
    refresh, outputs, odd_folder, monkeypatch
):
    def raise_disk_full(source):
        raise OSError("disk full")

    failing_run = refresh()
    monkeypatch.setattr(failing_run, "archive_candidates", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        failing_run.run()
    assert list_archived_artefacts(outputs) == PREPARED_ARTEFACTS
    assert outputs.log(MCH).count() == 1 and not outputs.tables.has(
        MCH.candidates_table
    )

    train_rows = rows_of(outputs.snapshot(MCH_RUN, "train"))
    refresh().run()
    assert_same_rows(outputs.snapshot(MCH_RUN, "train"), train_rows)
    assert_same_rows(outputs.log(MCH), run_sql(odd_folder, runs_sql.MCH_EVALUATE_ONLY))
    assert_same_rows(outputs.published(MCH), run_sql(odd_folder, runs_sql.MCH_REFRESH))


def test_rerun_with_changed_input_upserts_log_row(spark, refresh, outputs, odd_folder):
    outputs.append_to_log(
        spark.sql("SELECT 0.5 AS accuracy, '2020-01-01' AS refresh_date"), MCH_RUN
    )
    Refresh(
        MCH_RUN, FolderStore(spark, odd_folder), outputs, known_before="2024-07-01"
    ).log_accuracy()
    other_run, first_attempt = sorted(
        rows_of(outputs.log(MCH)), key=lambda row: row["refresh_date"]
    )
    refresh().log_accuracy()
    (expected,) = run_sql(odd_folder, runs_sql.MCH_EVALUATE_ONLY)
    assert first_attempt != expected
    assert_same_rows(outputs.log(MCH), [other_run, expected])


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_publish_preserves_existing_table(spark, tmp_path, in_catalog):
    outputs = Outputs(
        (
            CatalogStore(spark, "default")
            if in_catalog
            else FolderStore(spark, str(tmp_path))
        ),
        "",
    )
    outputs.publish(spark.range(3), MCH)
    with pytest.raises(Exception, match="disk full"):
        outputs.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
            MCH,
        )
    assert collect_sorted_tuples(outputs.published(MCH)) == [(0,), (1,), (2,)]
    outputs.publish(outputs.published(MCH).filter("id = 1"), MCH)
    assert collect_sorted_tuples(outputs.published(MCH)) == [(1,)]


def test_proposals_match_with_and_without_archived_candidates(refresh, tmp_path):
    direct_proposals = rows_of(refresh(threshold=0.9).proposals())
    assert direct_proposals and not (tmp_path / "out").exists()
    refresh(threshold=0.9).archive_candidates()
    assert_same_rows(refresh().proposals(), direct_proposals)


def test_later_run_preserves_earlier_archive_for_rollback(refresh, outputs, tmp_path):
    earlier_run = refresh(refresh_date="2024-07-01", threshold=0.99)
    later_run = refresh()
    earlier_run.run()
    archived = files_in(outputs.archive, "*/*/*=2024-07-01/**/*")
    published = rows_of(outputs.published(MCH))
    later_run.run()
    assert archived and files_in(outputs.archive, "*/*/*=2024-07-01/**/*") == archived
    assert outputs.published(MCH).count() > len(published)
    assert outputs.log(MCH).count() == 2
    unchanged_paths = [outputs.archive, outputs.tables.path(MCH.log_table)]
    mtimes_before = list(map(files_in, unchanged_paths))
    for _ in range(2):
        main(
            [
                "rollback",
                "mch",
                "--output",
                f"{tmp_path}/out",
                "--refresh-date",
                "2024-07-01",
            ]
        )
        assert_same_rows(outputs.published(MCH), published)
    assert list(map(files_in, unchanged_paths)) == mtimes_before


def test_rollback_to_run_without_candidates_publishes_empty_table(spark, outputs):
    outputs.write_snapshot(spark.range(0), MCH_RUN, CANDIDATES)
    outputs.publish(spark.range(3), MCH)
    publish_archived(outputs, MCH, MCH_RUN.refresh_date)
    assert outputs.published(MCH).columns == ["id"] and outputs.published(MCH).isEmpty()


@pytest.mark.parametrize("absent", ["*", "_SUCCESS", "part-00001*"])
def test_rollback_rejects_incomplete_archive(spark, outputs, tmp_path, absent):
    outputs.write_snapshot(spark.range(9, numPartitions=3), MCH_RUN, CANDIDATES)
    intact, partial = (
        outputs.dated_path(run, CANDIDATES)
        for run in (MCH_RUN, MCH_RUN.but(refresh_date="2024-07-01"))
    )
    shutil.copytree(intact, partial, ignore=shutil.ignore_patterns(absent))
    outputs.publish(spark.range(1), MCH)
    for refresh_date in ("2024-07-01", "2020-01-01"):
        with pytest.raises(SystemExit, match=f"no complete archive .*{refresh_date}"):
            main(
                [
                    "rollback",
                    "mch",
                    "--output",
                    f"{tmp_path}/out",
                    "--refresh-date",
                    refresh_date,
                ]
            )
    assert collect_sorted_tuples(outputs.published(MCH)) == [(0,)]


def test_run_cleans_up_scratch_tables(spark, refresh, tiny_tiles):
    scratch = (
        checkpoint_root(spark).removeprefix("file:"),
        f"*{spark.sparkContext.applicationId}/**/*",
    )
    mtimes_before = files_in(*scratch)
    refresh().run()
    assert files_in(*scratch) == mtimes_before


def test_custom_taxonomy_with_string_keys_in_orc_tables(
    spark, frame, vectoriser, outputs, tmp_path
):
    shop = Taxonomy(
        "shop", leaf="shelf", ancestors=("bay", "aisle", "floor"), block="brand"
    )
    store = FolderStore(spark, str(tmp_path), "orc")
    texts = dict.fromkeys(
        ["scan_desc", "partial_desc", "partial_desc_test"], ["Tea", "Soap"]
    )
    levels = dict.fromkeys(shop.levels.values(), ["drinks", "bath"])
    store.write(
        frame(scan_cd=["A-1", "A-2"], brand=["own"] * 2, **texts, **levels),
        shop.labelled_table,
        "error",
    )
    store.write(
        frame(scan_cd=["B-1", "B-2"], brand=["own", "other"], **texts),
        shop.unlabelled_table,
        "error",
    )
    Refresh(
        RunSettings(shop, threshold=0.99, train_fraction=1),
        store,
        outputs,
        model=vectoriser.model,
    ).run()
    published = outputs.published(shop).select("scan_cd", "scan_cd_matched", "shelf")
    assert collect_sorted_tuples(published) == [("B-1", "A-1", "drinks")]


def test_cli_refreshes_catalog_tables_with_uppercase_columns(
    spark, odd_folder, tmp_path
):
    spark.sql("CREATE DATABASE retail")
    for name in (*MCH.product_tables, *tables_for("word")):
        table = FolderStore(spark, odd_folder).read(name)
        table.toDF(*map(str.upper, table.columns)).write.saveAsTable(f"retail.{name}")
    for _ in range(2):
        main(
            [
                "refresh",
                "mch",
                "--database",
                "retail",
                "--output",
                str(tmp_path),
                "--refresh-date",
                "2025-01-15",
            ]
        )
    assert_same_rows(
        spark.table("retail.cos_sim_res_mch"), run_sql(odd_folder, runs_sql.MCH_REFRESH)
    )
    assert_same_rows(
        spark.table("retail.nlp_training_output_mch"),
        run_sql(odd_folder, runs_sql.MCH_EVALUATE_ONLY),
    )


def test_cli_lists_queries_and_writes_results(spark, odd_folder, tmp_path, capsys):
    main(["list"])
    assert "label_counts" in capsys.readouterr().out
    main(
        [
            "query",
            "label_counts",
            "--input",
            odd_folder,
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/counts"),
        run_sql(odd_folder, runs_sql.LABEL_COUNTS),
    )


def test_model_from_mixed_case_vectors_works_across_cli_commands(
    spark, frame, tmp_path, capsys
):
    (tmp_path / "vectors.txt").write_text("3 2\nTEA 9 9\ntea 3 4\nAcme 1 0\n")
    main(
        [
            "model",
            "--vectors",
            f"{tmp_path}/vectors.txt",
            "--output",
            f"{tmp_path}/model",
        ]
    )
    model_path = capsys.readouterr().out.strip()
    texts = ["scan_desc", "partial_desc", "partial_desc_test"]
    store = FolderStore(spark, f"{tmp_path}/in")
    labelled = frame(
        scan_cd=[1],
        **dict.fromkeys([*texts, *SDM.levels.values()], ["the Tea"]),
        **{SDM.block: ["b"]},
    )
    unlabelled = frame(
        scan_cd=[2], **dict.fromkeys(texts, ["ACME"]), **{SDM.block: ["b"]}
    )
    store.write(labelled, SDM.labelled_table, "error")
    store.write(unlabelled, SDM.unlabelled_table, "error")
    unlabelled.write.parquet(f"{tmp_path}/landing/{SDM.unlabelled_table}")

    common_args = [
        "--input",
        store.root,
        "--model",
        model_path,
        "--threshold",
        "0.5",
        "--output",
    ]
    main(["refresh", "sdm", "--train-fraction", "1", *common_args, f"{tmp_path}/r"])
    main(
        [
            "stream",
            "sdm",
            "candidates",
            "--landing",
            f"{tmp_path}/landing",
            *common_args,
            f"{tmp_path}/s",
        ]
    )
    main(["query", "assignment_status", *common_args, f"{tmp_path}/q"])
    main(["match", "sdm", *common_args, f"{tmp_path}/m"])
    for result_path in (
        f"r/tables/{SDM.candidates_table}.parquet",
        "s/candidates",
        "q",
        "m",
    ):
        actual = spark.read.parquet(f"{tmp_path}/{result_path}").select(
            "scan_cd", SDM.leaf, "similarity_score"
        )
        assert collect_sorted_tuples(actual) == [(2, "the Tea", pytest.approx(0.6))]


def test_cli_reports_invalid_setting(odd_folder, tmp_path):
    with pytest.raises(SystemExit, match="threshold must be"):
        main(
            [
                "refresh",
                "sdm",
                "--input",
                odd_folder,
                "--output",
                str(tmp_path),
                "--threshold",
                "90",
            ]
        )
