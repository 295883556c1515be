import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.support import Crash, append_rows, assert_rows_equal, run_duckdb_query
from threadpulse.jobs import post_totals, upserts
from threadpulse.jobs.post_totals import PostTotals
from threadpulse.plans import activity_sql, graph_sql
from threadpulse.sources.tables import Tables
from threadpulse.storage import keyed
from threadpulse.storage.location import Location
from threadpulse.storage.tables import VersionedTables


@pytest.fixture
def store(spark, tmp_path):
    return VersionedTables(spark, tmp_path / "store")


@pytest.fixture(scope="module")
def history(spark, odd_folder):
    return Tables(spark, odd_folder).history()


def test_person_upserts_are_order_independent_and_idempotent(spark, odd_folder, store):
    persons_df = Tables(spark, odd_folder).read("persons")
    for condition in (
        "line_id >= 45",
        "line_id < 20",
        "line_id BETWEEN 10 AND 44",
        "line_id < 20",
    ):
        upserts.upsert_persons(persons_df.where(condition), store)
    columns = ["person_id", "line_id", "first_name"]
    assert_rows_equal(
        store.read("persons").select(columns),
        run_duckdb_query(odd_folder, graph_sql.UPSERT_PERSONS_SQL).select(columns),
    )


def test_link_recovery_is_idempotent(history, store):
    upserts.store_links(history, store)
    original_links = store.read("links").toArrow()
    assert upserts.recover_links(history, store) > 0
    assert upserts.recover_links(history, store) == 0
    assert_rows_equal(store.read("links").where("NOT recovered"), original_links)


def test_backfill_corrections_produce_complete_counts_and_are_idempotent(
    history, odd_folder, store
):
    upserts.store_on_time_counts(history, store)
    upserts.backfill_counts(history, store)
    expected_counts = run_duckdb_query(odd_folder, activity_sql.POST_COUNTS_SQL)
    assert_rows_equal(store.read("counts"), expected_counts)
    assert_rows_equal(
        upserts.apply_corrections(store.read("counts"), store.read("corrections")),
        expected_counts,
    )
    upserts.backfill_counts(history, store)
    assert_rows_equal(store.read("corrections"), [])


def test_totals_are_independent_of_how_rows_are_split_across_loads(
    history, odd_folder, store
):
    totals = PostTotals(store.folder)
    bucket_col = pmod(xxhash64("arrived_at", "person_id"), 3)
    for load_no, bucket in enumerate([2, 0, 2, 1]):
        assert totals.merge(f"load {load_no}", history.where(bucket_col == bucket))
    assert not totals.merge("load 0", history)
    assert_rows_equal(
        totals.read(), run_duckdb_query(odd_folder, activity_sql.MERGE_POST_TOTALS_SQL)
    )


def test_late_rows_reassign_entire_threads_and_interrupted_load_can_be_retried(
    spark, store, tmp_path, monkeypatch
):
    def create_load(name, posts=(), comments=()):
        """Write a load and return (name, history). Posts are (id, ts); comments are (id, ts, post, parent comment)."""
        comment_columns = (
            "comment_id",
            "created_at",
            "reply_to_post_id",
            "reply_to_comment_id",
        )
        common = {"msg_id": 0, "person_id": 1}
        append_rows(
            tmp_path / name,
            "post_events",
            [{"post_id": n, "created_at": ts, **common} for n, ts in posts],
        )
        append_rows(
            tmp_path / name,
            "comment_events",
            [{**dict(zip(comment_columns, row)), **common} for row in comments],
        )
        append_rows(tmp_path / name, "like_events", [])
        return name, Tables(spark, tmp_path / name).history()

    def crash(*_):
        raise Crash

    def assert_totals(expected):
        assert_rows_equal(
            totals.read().select("post_id", "n_comments", "n_replies"), expected
        )

    totals = PostTotals(store.folder)
    totals.merge(
        *create_load(
            "first",
            [(1, 0), (2, 590)],
            [(7, 700, 1, None), (8, 800, None, 7), (10, 990, None, 9)],
        )
    )
    assert_totals([(1, 1, 1)])

    earlier_version_and_missing_parent = create_load(
        "second", comments=[(7, 310, 2, None), (9, 900, None, 8)]
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Location, "rename", crash)
        totals.merge(*earlier_version_and_missing_parent)
    assert totals.applied_loads() == ["first"]
    assert_totals([(1, 1, 1)])
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(post_totals._LoadMerger, "store_links", crash)
        totals.merge(*earlier_version_and_missing_parent)
    assert_totals([(1, 1, 1)])
    with pytest.raises(ValueError, match="'second' was stopped"):
        totals.merge(*create_load("another"))
    totals.merge(*earlier_version_and_missing_parent)
    assert_totals([(2, 1, 3)])

    # An earlier first post shifts the tick boundaries, so comment 7 and post 2 no longer fall in the same tick.
    totals.merge(*create_load("third", posts=[(3, -100)]))
    assert_totals([])


def test_incremental_load_relinks_and_rewrites_only_affected_rows(
    spark, history, odd_folder, store, monkeypatch
):
    relinked_counts = []
    original_resolve = post_totals.resolve_threads

    def spy_resolve_threads(comments_df, *args):
        relinked_counts.append(comments_df.count())
        return original_resolve(comments_df, *args)

    monkeypatch.setattr(keyed, "RANGE_BITS", 8)
    monkeypatch.setattr(keyed, "N_RANGES", 16)
    monkeypatch.setattr(post_totals, "resolve_threads", spy_resolve_threads)
    totals = PostTotals(store.folder)
    is_deferred = pmod(xxhash64("arrived_at", "person_id"), 400) == 0
    totals.merge("most", history.where(~is_deferred))
    totals.merge("rest", history.where(is_deferred))
    assert_rows_equal(
        totals.read(), run_duckdb_query(odd_folder, activity_sql.MERGE_POST_TOTALS_SQL)
    )
    assert relinked_counts[1] < history.threads.where("post_id IS NULL").count() / 2
    assert 0 < totals.last_changes().count() < totals.read().count() / 4
