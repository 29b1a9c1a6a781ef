"""Tests for the streaming jobs on synthetic input, covering late data and micro-batch replay after a crash."""

import datetime
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmark.cli import main
from shelfmark.limits import BATCH_BYTES, BROADCAST_BYTES, BUCKET_ROWS
from shelfmark.queries.runs_sql import QUERY_SET
from shelfmark.sources.buckets import Buckets
from shelfmark.sources.products import LABELLED_ROLES
from shelfmark.sources.versioned import VersionedTable
from shelfmark.streaming import matching, standing
from shelfmark.streaming.arrivals import catch_up, labelled_stream, unlabelled_stream
from shelfmark.taxonomy import MCH, SDM
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples

MAY, JUNE, JULY = (datetime.datetime(2024, month, 1) for month in (5, 6, 7))


class LandingZone:
    """Landing folders for labelled and unlabelled products, with a file stream for each."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark, self.root = spark, root
        for name in ("labelled", "unlabelled"):
            (root / name).mkdir()
        self.labelled = labelled_stream(spark, f"{root}/labelled", MCH)
        self.unlabelled = unlabelled_stream(spark, f"{root}/unlabelled", MCH)

    def deliver(self, folder: str, without: str | None = None, **columns: list) -> None:
        """Write a Parquet file to `folder`, filling unspecified columns with nulls and omitting column `without`."""
        types = dict.fromkeys(LABELLED_ROLES, pa.string()) | {
            "updated_at": pa.timestamp("us")
        }
        columns = {
            role: pa.nulls(len(columns["scan_cd"]), dtype)
            for role, dtype in types.items()
        } | columns
        stored = {
            MCH.stored_names().get(role, role): values
            for role, values in columns.items()
            if role != without
        }
        pq.write_to_dataset(pa.table(stored), self.root / folder)

    def table(self, *key: str, **options: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/by_{key[0]}", key, **options)

    def run_twice(self, job: DataStreamWriter) -> None:
        """Run the job, then delete its last checkpoint commit and rerun to simulate replay after a post-write crash."""
        catch_up(job, f"{self.root}/checkpoint")
        commit = max((self.root / "checkpoint" / "commits").glob("[0-9]"))
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink()
        catch_up(job, f"{self.root}/checkpoint")


@pytest.fixture
def landing(spark, tmp_path, configure) -> LandingZone:
    configure("spark.sql.shuffle.partitions", 2)
    return LandingZone(spark, tmp_path)


@pytest.fixture
def filed(frame):
    levels = dict.fromkeys(["leaf", "parent", "grandparent", "root"], ["teas", "soaps"])
    return frame(scan_cd=[10, 11], block=["a", "a"], text=["tea", "soap"], **levels)


@pytest.fixture
def by_block(filed) -> Buckets:
    return Buckets.of(filed, "block")


def corrupt_other_buckets(folder: Path, column: str, spared: str | None) -> int:
    """Corrupt the data in bucket files that lack `spared` in `column`, so reading them fails. Return the file count."""
    files = folder.glob("**/bucket_of_*/*.parquet")
    files_to_corrupt = [
        path for path in files if spared not in pq.read_table(path)[column].to_pylist()
    ]
    for path in files_to_corrupt:
        content = path.read_bytes()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(len(content) - 4 - footer_size) + content[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    return len(files_to_corrupt)


def test_candidates_are_appended_exactly_once(
    spark, landing, by_block, vectoriser, tmp_path
):
    job = matching.append_candidates(
        landing.unlabelled, by_block, vectoriser, 0.99, MCH, f"{tmp_path}/candidates"
    )
    for key, text in [(1, "Teas"), (2, "SOAP")]:
        landing.deliver(
            "unlabelled", scan_cd=[key, key, 3], block=["a", "a", "b"], text=[text] * 3
        )
        landing.run_twice(job)
    actual = spark.read.parquet(f"{tmp_path}/candidates").select("scan_cd", MCH.leaf)
    assert collect_sorted_tuples(actual) == [
        (1, "teas"),
        (1, "teas"),
        (2, "soaps"),
        (2, "soaps"),
    ]


def test_upsert_keeps_best_match(landing, frame, vectoriser):
    queries = frame(scan_cd=[1, 2, 3], block=["a", "b", "c"], text=["tea"] * 3)
    table = landing.table("scan_cd")
    job = matching.upsert_best_matches(
        landing.labelled, Buckets.of(queries, "block"), vectoriser, MCH, table
    )
    for keys, texts in [
        ([21, 22, 23], ["green tea", "tea", "tea"]),
        ([31, 12, 13], ["tea", "green tea", "tea"]),
    ]:
        landing.deliver(
            "labelled",
            scan_cd=keys,
            block=["a", "b", "c"],
            leaf=["teas"] * 3,
            text=texts,
        )
        landing.run_twice(job)
    assert collect_sorted_tuples(table.read().select("scan_cd", "scan_cd_matched")) == [
        (1, 31),
        (2, 22),
        (3, 13),
    ]


def test_late_rows_are_counted_once_by_event_date(landing, by_block, vectoriser):
    table = landing.table("update_day")
    job = matching.track_daily_coverage(
        landing.unlabelled, by_block, vectoriser, 0.99, table
    )
    for days, texts in [
        ([MAY, JULY, None], ["tea", "12", "tea"]),
        ([MAY, MAY, MAY], ["tea", "battery", None]),
    ]:
        landing.deliver(
            "unlabelled",
            scan_cd=[1, 1, 2],
            block=["a"] * 3,
            text=texts,
            updated_at=days,
        )
        landing.run_twice(job)
    actual = table.read().select("update_day", "n_rows", "n_paired", "n_covered")
    assert collect_sorted_tuples(actual) == [
        (MAY.date(), 4, 3, 2),
        (JULY.date(), 1, 0, 0),
    ]


@pytest.mark.parametrize("broadcast_bytes", [1, BROADCAST_BYTES.default])
def test_query_set_keeps_lowest_eligible_key_per_description(
    landing, filed, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    table = landing.table("scan_desc")
    job = standing.maintain_query_set(landing.unlabelled, filed, MCH, table)
    for keys in ([5, 6, 1], [4, 7, 1]):
        landing.deliver(
            "unlabelled",
            scan_cd=keys,
            scan_desc=[None, "TEA", "TEA"],
            block=["a", "a", "unknown"],
        )
        landing.run_twice(job)
    assert collect_sorted_tuples(
        table.read().select("scan_desc", "scan_cd", "n_rows")
    ) == [(None, 4, 2), ("TEA", 6, 2)]


def test_catalogue_keeps_latest_product_version(landing, vectoriser):
    table = landing.table("scan_cd")
    job = standing.maintain_vectorised_catalogue(
        landing.labelled, vectoriser, MCH, table
    )
    landing.deliver(
        "labelled",
        scan_cd=[1, 2, 3],
        leaf=["teas"] * 3,
        text=["tea"] * 3,
        updated_at=[JUNE] * 3,
    )
    landing.run_twice(job)
    landing.deliver(
        "labelled",
        scan_cd=[1, 2, 3],
        leaf=["old", None, "undated"],
        updated_at=[MAY, JULY, None],
    )
    landing.run_twice(job)
    actual = table.read().selectExpr("scan_cd", MCH.leaf, "features IS NOT NULL")
    assert collect_sorted_tuples(actual) == [
        (1, "teas", True),
        (2, None, False),
        (3, "teas", True),
    ]


def test_queue_release_time_uses_earliest_labelled_row_in_block(landing):
    queue = landing.table("scan_cd", MCH.block)
    job = standing.track_waiting_products(
        landing.unlabelled, landing.labelled, MCH, landing.table("block"), queue
    )
    landing.deliver(
        "unlabelled",
        scan_cd=[1, 2, 3],
        block=["a", "b", "c"],
        updated_at=[MAY, JULY, MAY],
    )
    landing.deliver(
        "labelled", scan_cd=[9], block=["a"], leaf=["teas"], updated_at=[JULY]
    )
    landing.run_twice(job)
    assert collect_sorted_tuples(queue.read()) == [
        (1, "a", MAY, JULY),
        (2, "b", JULY, None),
        (3, "c", MAY, None),
    ]
    landing.deliver(
        "labelled",
        scan_cd=[9] * 3,
        block=["a", "b", "c"],
        leaf=["x", "x", None],
        updated_at=[JUNE] * 3,
    )
    landing.run_twice(job)
    assert collect_sorted_tuples(queue.read()) == [
        (1, "a", MAY, JUNE),
        (2, "b", JULY, JULY),
        (3, "c", MAY, None),
    ]


@pytest.mark.parametrize("sink", ["folder", "table"])
def test_checkpoint_mismatch_or_missing_column_leaves_sink_unchanged(
    landing, by_block, vectoriser, tmp_path, sink
):
    table = landing.table("scan_cd")
    if sink == "folder":
        source = "unlabelled"
        job = matching.append_candidates(
            landing.unlabelled, by_block, vectoriser, 0, MCH, table.path
        )
    else:
        source = "labelled"
        job = standing.maintain_vectorised_catalogue(
            landing.labelled, vectoriser, MCH, table
        )

    def get_sink_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in Path(table.path).glob("**/*")}

    landing.deliver(source, scan_cd=[1], block=["a"], text=["tea"])
    catch_up(job, f"{tmp_path}/checkpoint")
    first_batch_mtimes = get_sink_mtimes()
    landing.deliver(source, scan_cd=[2], block=["a"], text=["soap"])
    with pytest.raises(
        StreamingQueryException, match="written under another checkpoint"
    ):
        catch_up(job, f"{tmp_path}/new checkpoint")
    landing.deliver(source, scan_cd=[3], block=["a"], without="text")
    with pytest.raises(
        StreamingQueryException, match=f"/{source} lacks the column partial_desc"
    ):
        catch_up(job, f"{tmp_path}/checkpoint")
    assert get_sink_mtimes() == first_batch_mtimes


def test_backlog_is_split_into_batches_with_bucket_pruning(
    landing, frame, vectoriser, configure, tmp_path
):
    spark = landing.spark
    configure(BUCKET_ROWS.key, 2)
    configure(BATCH_BYTES.key, 1)
    levels = dict.fromkeys(["leaf", "parent", "grandparent", "root"], ["teas"] * 8)
    frame(
        scan_cd=range(10, 18), block=list("abcdefgh"), text=["tea"] * 8, **levels
    ).write.parquet(f"{tmp_path}/filed")
    Buckets.kept_in(
        f"{tmp_path}/kept", spark.read.parquet(f"{tmp_path}/filed"), "block"
    )
    assert corrupt_other_buckets(tmp_path / "kept", "block", spared="c") >= 2

    reopened = Buckets.kept_in(
        f"{tmp_path}/kept", spark.read.parquet(f"{tmp_path}/filed"), "block"
    )
    for key in (1, 2):
        landing.deliver(
            "unlabelled", scan_cd=[key], block=["c"], text=["tea"], without="updated_at"
        )
    stream = unlabelled_stream(spark, f"{tmp_path}/unlabelled", MCH)
    catch_up(
        matching.append_candidates(
            stream, reopened, vectoriser, 0, MCH, f"{tmp_path}/out"
        ),
        f"{tmp_path}/c",
    )
    actual = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted((row.scan_cd, row.scan_cd_matched) for row in actual) == [
        (1, 12),
        (2, 12),
    ]
    assert {row.batch for row in actual} == {0, 1}


def test_queue_lookup_reads_only_blocks_whose_first_labelled_time_changed(
    landing, configure, tmp_path
):
    configure(BUCKET_ROWS.key, 2)
    queue = landing.table("scan_cd", MCH.block, bucket_by=MCH.block)
    blocks = landing.table("block", bucket_by="block")
    job = standing.track_waiting_products(
        landing.unlabelled, landing.labelled, MCH, blocks, queue
    )
    landing.deliver(
        "unlabelled", scan_cd=range(8), block=list("abcdefgh"), updated_at=[MAY] * 8
    )
    landing.deliver(
        "labelled",
        scan_cd=range(7),
        block=list("bcdefgh"),
        leaf=["x"] * 7,
        updated_at=[JUNE] * 7,
    )
    catch_up(job, f"{tmp_path}/checkpoint")
    assert corrupt_other_buckets(Path(queue.path), MCH.block, spared="a") >= 2
    landing.deliver(
        "labelled",
        scan_cd=range(8),
        block=list("abcdefgh"),
        leaf=["x"] * 8,
        updated_at=[JULY] * 8,
    )
    catch_up(job, f"{tmp_path}/checkpoint")
    assert collect_sorted_tuples(
        landing.spark.read.parquet(f"{queue.path}/changes-00000001")
    ) == [(0, "a", MAY, JULY)]


def test_cli_stream_processes_landing_folder(spark, odd_folder, tmp_path):
    (tmp_path / SDM.unlabelled_table).mkdir()
    shutil.copy(
        f"{odd_folder}/{SDM.unlabelled_table}.parquet", tmp_path / SDM.unlabelled_table
    )
    main(
        [
            "stream",
            "sdm",
            "query_set",
            "--input",
            odd_folder,
            "--landing",
            str(tmp_path),
            "--output",
            f"{tmp_path}/o",
        ]
    )
    stored = VersionedTable(spark, f"{tmp_path}/o/query_set", ["scan_desc"]).read()
    queries = stored.select("scan_cd", "scan_desc", "partial_desc", SDM.block)
    assert_same_rows(queries, run_sql(odd_folder, QUERY_SET))
