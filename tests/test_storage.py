import pytest

from tests.support import Crash, assert_rows_equal, count_scanned_rows
from threadpulse.session import run_concurrently
from threadpulse.storage import keyed, scratch
from threadpulse.storage.keyed import StateSpec, StateTable
from threadpulse.storage.location import Location
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.tables import BatchLog, VersionedTables


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (folder,) = run_concurrently(
            spark, lambda: scratch.new_scratch_folder(spark).make_folder()
        )
        assert folder.exists()
    assert not folder.exists()
    assert_rows_equal(scratch.materialize(outer_df), [(0,)])


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_scratch_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.resolve_shared_folder(None, master)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    store = VersionedTables(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.replace(numbers=spark.range(1))
    with pytest.raises(Crash), store.next_version() as staging:
        (staging / "numbers").write_table(spark.range(5, 6))
        raise Crash
    assert_rows_equal(store.read("numbers"), [(0,)])
    store.replace(numbers=spark.range(9, 10))
    assert_rows_equal(store.read("numbers"), [(9,)])


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    store = VersionedTables(spark, tmp_path)
    with pytest.raises(FileExistsError), store.next_version() as staging:
        (staging / "numbers").write_table(spark.range(5, 6))
        store.replace(numbers=spark.range(1))
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_batch_append_is_idempotent_and_parquet_readers_skip_uncommitted_data(
    spark, tmp_path
):
    log = BatchLog(spark, tmp_path)
    assert log.append(spark.range(2), 0) and log.append(spark.range(0), 1)
    assert not log.append(spark.range(2), 0)
    with pytest.raises(Crash), log.batch(2).staged() as staging:
        staging.write_table(spark.range(7))
        raise Crash
    assert_rows_equal(log.read(), [(0,), (1,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0, 0), (1, 0)])


@pytest.mark.parametrize(
    ("key", "expected", "n_obsolete"), [(None, [21, 7, 8], 7), ("id", [6, 15, 7, 8], 6)]
)
def test_old_batches_become_obsolete_after_compaction(
    spark, tmp_path, key, expected, n_obsolete
):
    sum_spec = StateSpec("sums", key, lambda df: df.selectExpr("sum(id) AS id"))
    table = StateTable(sum_spec, Location(spark, tmp_path), rollup_every=3)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        table.append(spark.range(batch_id + 1, batch_id + 2, numPartitions=1), batch_id)
    assert_rows_equal(table.before(8), [(total,) for total in expected])
    assert_rows_equal(table.before(5), [(6,), (4,), (5,)])
    assert len(table.obsolete(8)) == n_obsolete
    with pytest.raises(FileNotFoundError):
        table.before(9)


@pytest.mark.parametrize("key", [None, "id"])
def test_state_table_reads_and_writes_without_directory_listing(
    spark, tmp_path, monkeypatch, key
):
    table = StateTable(StateSpec("ids", key), Location(spark, tmp_path), rollup_every=2)
    with monkeypatch.context() as patch:
        patch.delattr(Location, "names")
        for batch_id in range(5):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
            assert_rows_equal(
                table.look_up(batch_id + 1, spark.range(5)),
                [(n,) for n in range(batch_id + 1)],
            )
    for batch_id in range(1, 6):
        live_files = {
            file
            for later_id in range(batch_id, 6)
            for file in table.before(later_id).inputFiles()
        }
        assert not [
            file
            for file in live_files
            for folder in table.obsolete(batch_id)
            if f"{folder}/" in file
        ]


def test_lookup_scans_only_matching_key_ranges_regardless_of_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "RANGE_BITS", 14)
    for n_ranges in (3, 30):
        n_rows = n_ranges << 14
        table = StateTable(
            StateSpec("posts", "id"), Location(spark, tmp_path / str(n_ranges))
        )
        table.append(spark.range(n_rows - 100), 0)
        table.append(spark.range(n_rows - 100, n_rows), 1)
        lookup_keys = scratch.materialize(
            spark.range(n_rows - 10_000, n_rows).union(spark.range(5))
        )
        assert (
            count_scanned_rows(table.before(2, near=lookup_keys))
            == (2 << 14) + lookup_keys.count()
        )
        assert_rows_equal(
            table.before(2, near=lookup_keys).join(lookup_keys, "id"), lookup_keys
        )


@pytest.mark.parametrize("n_keys", [0, 3, 40, 400])
def test_range_pruning_keeps_all_requested_keys_when_ids_are_sparse(
    spark, tmp_path, monkeypatch, n_keys
):
    monkeypatch.setattr(keyed, "N_RANGES", 16)
    ids = spark.range(2000).selectExpr(
        f"CASE id WHEN 0 THEN {-(2**63)} WHEN 1 THEN NULL ELSE xxhash64(id) END AS id"
    )
    table = StateTable(StateSpec("ids", "id"), Location(spark, tmp_path))
    table.append(ids, 0)
    table.append(ids.limit(0), 1)
    lookup_keys = spark.createDataFrame(ids.toArrow()[:n_keys])
    assert_rows_equal(
        table.before(2, near=lookup_keys).join(lookup_keys, "id"), lookup_keys.dropna()
    )


def test_lookup_uses_full_scan_only_for_small_tables(spark, tmp_path, monkeypatch):
    table = StateTable(StateSpec("posts", "id"), Location(spark, tmp_path))
    lookup_keys = spark.range(40, 50)
    table.append(spark.range(1000), 0)
    assert table.look_up(1, lookup_keys).count() == 1000
    monkeypatch.setattr(keyed, "SMALL_BYTES", table.folder.size() - 1)
    assert_rows_equal(table.look_up(1, lookup_keys), lookup_keys)


def test_manifest_counts_entries_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "names")
    manifest = Manifest(Location(spark, tmp_path / "commits"))
    for entry_id in range(20):
        assert manifest.count() == entry_id
        manifest.add(entry_id)
