"""Lifetime totals per post, maintained incrementally by merging event loads in any order.

Late data is always accepted. A late parent links its orphaned replies, and a late-arriving earlier version of a
comment moves the comment and all its descendants. A load writes only the rows that it adds or changes, and reads
only the key ranges that it touches:

* New likes, and comments that are added to or removed from a post, are applied to its stored totals as deltas.
* Every comment is indexed by a ``thread`` key: its post, or else the missing or too recent parent at the root of its
  orphaned thread. Comments are relinked only when that parent arrives, or when a comment in their thread is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from threadpulse.defaults import TICK_SECONDS
from threadpulse.functions.time import TimeGrid, created_ts, tick_grid
from threadpulse.operators.ancestry import propagate_root_labels
from threadpulse.operators.history import EventHistory
from threadpulse.operators.relational import (
    keep_first,
    keep_last,
    lookup,
    prefilter,
    union,
)
from threadpulse.operators.threads import resolve_threads
from threadpulse.session import run_concurrently
from threadpulse.storage.keyed import StateSpec, StateTable
from threadpulse.storage.location import Location
from threadpulse.storage.manifest import Manifest
from threadpulse.storage.scratch import materialize, scratch_scope

VERSION_COLUMNS = [
    "created_at",
    "msg_id",
    "person_id",
    "reply_to_post_id",
    "reply_to_comment_id",
]
ENGAGEMENT_KEY = ["post_id", "person_id"]


def _sum_engagement_deltas(engagements: DataFrame) -> DataFrame:
    return (
        engagements.groupBy(*ENGAGEMENT_KEY, "like_ts")
        .agg(F.sum("n").alias("n"))
        .where("n <> 0")
    )


POSTS_STATE = StateSpec(
    "posts", "post_id", partial(keep_first, key="post_id", order=["ts"])
)
COMMENTS_STATE = StateSpec(
    "comments", "comment_id", partial(keep_last, key="comment_id", order=["load_no"])
)
THREADS_STATE = StateSpec("threads", "thread.id", lambda members: members.distinct())
# Per post and person: likes, deduplicated by second, plus a row with a null like_ts that holds their comment count.
ENGAGEMENTS_STATE = StateSpec("engagements", "post_id", _sum_engagement_deltas)
TOTALS_STATE = StateSpec(
    "totals", "post_id", partial(keep_last, key="post_id", order=["load_no"])
)

_COUNT_COLUMNS = ("n_likes", "n_comments", "n_replies", "n_people")

# Kinds of thread root: a linked post, a post or a comment that is missing or too recent, or a cycle.
_LINKED = "0"
_MISSING_POST = "1"
_MISSING_COMMENT = "2"
_CYCLE = "3"


def _thread_key_sql(kind: str, root_id: str) -> str:
    return f"named_struct('kind', {kind}, 'id', coalesce({root_id}, 0L))"


# The thread key shared by all comments that are in a cycle or descend from one.
_CYCLE_THREAD_KEY = _thread_key_sql(_CYCLE, "NULL")


def _get_state_table(folder: Location, spec: StateSpec) -> StateTable:
    return StateTable(spec, folder / spec.name)


@dataclass(frozen=True)
class _LoadMerger:
    """Merges a single load into the state tables."""

    folder: Location
    load: EventHistory
    load_no: int

    def _look_up(self, spec: StateSpec, keys_df: DataFrame, *keys: str) -> DataFrame:
        """Return the current rows matching ``keys_df`` on ``keys`` (default ``spec.key``). May include extra rows."""
        rows = _get_state_table(self.folder, spec).before(self.load_no, keys_df)
        return spec.fold(prefilter(rows, keys_df, *keys or [spec.key]))

    def _write(self, spec: StateSpec, rows: DataFrame) -> DataFrame:
        return _get_state_table(self.folder, spec).append(rows, self.load_no)

    def _unsettled(self, incoming: DataFrame, posts: DataFrame) -> DataFrame:
        """Return stored comments that arrived again, share a thread with a replaced one, or whose root has arrived."""
        matched = self._look_up(COMMENTS_STATE, incoming).join(
            incoming.toDF("comment_id", "new_version"), "comment_id"
        )
        threads = union(
            [
                matched.where("new_version < version").select("thread"),
                incoming.selectExpr(
                    f"{_thread_key_sql(_MISSING_COMMENT, 'comment_id')} AS thread"
                ),
                posts.selectExpr(
                    f"{_thread_key_sql(_MISSING_POST, 'post_id')} AS thread"
                ),
            ]
        )
        threads = materialize(threads.distinct())
        members = lookup(
            self._look_up(THREADS_STATE, threads), threads, "thread", "semi"
        )
        return self._look_up(
            COMMENTS_STATE, materialize(union([incoming, members]).select("comment_id"))
        )

    def relink(self, ticks: TimeGrid, everything: bool) -> DataFrame:
        """Return the ``version``, ``post_id``, ``thread`` and ``old`` row of every comment that the load may change."""
        versions = self.load.comments.groupBy("comment_id").agg(
            F.min(struct(*VERSION_COLUMNS)).alias("version")
        )
        incoming, posts = run_concurrently(
            self.folder.spark,
            partial(materialize, versions),
            partial(self._write, POSTS_STATE, self.load.post_times()),
        )
        stored = settled = incoming.selectExpr(
            "*", "bigint(NULL) AS post_id", f"{_CYCLE_THREAD_KEY} AS thread"
        ).limit(0)
        if self.load_no and everything:
            stored = COMMENTS_STATE.fold(
                _get_state_table(self.folder, COMMENTS_STATE).before(self.load_no)
            )
        elif self.load_no:
            stored = self._unsettled(incoming, posts)
        comments = materialize(
            union(
                [
                    incoming,
                    stored.selectExpr(
                        "comment_id",
                        "version",
                        "struct(version, post_id, thread) AS old",
                    ),
                ]
            )
            .groupBy("comment_id")
            .agg(F.min("version").alias("version"), F.max("old").alias("old"))
        )
        flattened = comments.select("comment_id", "version.*").withColumn(
            "ts", created_ts()
        )
        if self.load_no:
            parent_ids = flattened.selectExpr(
                "reply_to_post_id AS post_id", "reply_to_comment_id AS comment_id"
            )
            posts = POSTS_STATE.fold(
                union([posts, self._look_up(POSTS_STATE, parent_ids)])
            )
            settled = materialize(
                self._look_up(COMMENTS_STATE, parent_ids).join(
                    comments, "comment_id", "anti"
                )
            )
        parent_exprs = (
            "unix_seconds(version.created_at) AS ts",
            "version.reply_to_post_id IS NOT NULL AS is_direct",
        )
        links = resolve_threads(
            flattened, posts, ticks, settled.selectExpr("*", *parent_exprs)
        )
        return materialize(comments.join(self._filed(links, settled), "comment_id"))

    @staticmethod
    def _filed(links: DataFrame, settled: DataFrame) -> DataFrame:
        """Return each comment's ``post_id`` and ``thread``. A ``parent_unlinked`` one inherits its parent's thread."""
        parents = settled.selectExpr("comment_id AS parent_id", "thread AS above")
        missing_parent_key = _thread_key_sql(
            f"IF(is_direct, {_MISSING_POST}, {_MISSING_COMMENT})", "parent_id"
        )
        orphans = lookup(
            links.where("post_id IS NULL"), parents, "parent_id"
        ).selectExpr(
            "comment_id AS node",
            "IF(reason = 'parent_unlinked' AND above IS NULL, parent_id, NULL) AS up",
            f"IF(reason = 'parent_unlinked', above, {missing_parent_key}) AS label",
        )
        unlinked = propagate_root_labels(orphans).selectExpr(
            "node AS comment_id", f"coalesce(label, {_CYCLE_THREAD_KEY}) AS thread"
        )
        linked = links.selectExpr(
            "comment_id", "post_id", f"{_thread_key_sql(_LINKED, 'post_id')} AS thread"
        )
        return union([linked.where("post_id IS NOT NULL"), unlinked])

    def store_links(self, comments: DataFrame) -> None:
        changed = comments.where("NOT struct(version, post_id, thread) <=> old")
        self._write(
            COMMENTS_STATE, changed.drop("old").withColumn("load_no", lit(self.load_no))
        )
        self._write(THREADS_STATE, changed.select("thread", "comment_id"))

    def store_totals(self, comments: DataFrame) -> None:
        """Write updated totals for the affected posts. A post with no interactions left gets ``n_people = 0``."""
        comment_deltas = comments.where(
            "NOT (version <=> old.version AND post_id <=> old.post_id)"
        ).selectExpr(
            "stack(2, post_id, version, 1L, old.post_id, old.version, -1L) AS (post_id, version, n)"
        )
        comment_deltas = comment_deltas.where("post_id IS NOT NULL").select(
            "post_id", "version.*", "n"
        )
        likes = self.load.likes.selectExpr(
            *ENGAGEMENT_KEY, "unix_seconds(created_at) AS like_ts", "1L AS n"
        ).distinct()
        stored = likes.limit(0)
        if self.load_no:
            stored = materialize(
                self._look_up(
                    ENGAGEMENTS_STATE,
                    union([self.load.likes, comment_deltas]),
                    *ENGAGEMENT_KEY,
                )
            )
        new_likes = likes.join(stored, [*ENGAGEMENT_KEY, "like_ts"], "anti")
        deltas = self._write(
            ENGAGEMENTS_STATE,
            union([new_likes, comment_deltas.select(*ENGAGEMENT_KEY, "n")]),
        )
        people_deltas = (
            union([stored.withColumn("before", col("n")), deltas])
            .groupBy(*ENGAGEMENT_KEY)
            .agg(
                expr("int(sum(n) > 0) - int(coalesce(sum(before), 0) > 0) AS n_people")
            )
        )
        count_exprs = (
            "nvl2(reply_to_comment_id, 0, n) AS n_comments",
            "nvl2(reply_to_comment_id, n, 0) AS n_replies",
        )
        like_times = "like_ts AS first_like", "like_ts AS last_like"
        comment_times = (
            f"unix_seconds(version.created_at) AS {bound}_comment"
            for bound in ("first", "last")
        )
        partial_totals = [
            people_deltas,
            comment_deltas.selectExpr("post_id", *count_exprs),
            deltas.selectExpr(
                "post_id",
                "true AS affected",
                "nvl2(like_ts, 1, 0) AS n_likes",
                *like_times,
            ),
            comments.selectExpr("post_id", *comment_times),
        ]
        if self.load_no:
            # A post with a retracted comment has had all its comments relinked, so their times replace the stored ones.
            retractions = (
                comment_deltas.where("n < 0")
                .selectExpr("post_id", "true AS lost")
                .distinct()
            )
            time_resets = {
                name: expr(f"IF(lost, NULL, {name})")
                for name in ("first_comment", "last_comment")
            }
            partial_totals.append(
                self._look_up(TOTALS_STATE, deltas)
                .join(retractions, "post_id", "left")
                .withColumns(time_resets)
            )
        totals = (
            union(partial_totals)
            .groupBy("post_id")
            .agg(
                expr("any(affected) AS affected"),
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in _COUNT_COLUMNS
                ),
                *(
                    expr(f"min(first_{kind}) AS first_{kind}")
                    for kind in ("like", "comment")
                ),
                *(
                    expr(f"max(last_{kind}) AS last_{kind}")
                    for kind in ("like", "comment")
                ),
            )
        )
        self._write(
            TOTALS_STATE,
            totals.where("affected")
            .drop("affected")
            .withColumn("load_no", lit(self.load_no)),
        )


class PostTotals:
    """Reads the post totals stored in a folder and merges loads into them.

    A load is recorded when it starts and again when it commits. Readers see committed loads only, and an interrupted
    load must be retried before any other.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._begun = Manifest(folder / "begun")
        self._applied = Manifest(folder / "applied")

    def read(self) -> DataFrame:
        """Return the current totals of every post with at least one interaction."""
        if 0 not in self._applied:
            raise FileNotFoundError(f"no load has been merged into {self.folder}")
        time_exprs = (
            "least(first_like, first_comment) AS first_ts",
            "greatest(last_like, last_comment) AS last_ts",
        )
        current = TOTALS_STATE.fold(
            _get_state_table(self.folder, TOTALS_STATE).before(self._applied.count())
        )
        return current.where("n_people > 0").selectExpr(
            "post_id", *_COUNT_COLUMNS, *time_exprs
        )

    def last_changes(self) -> DataFrame:
        """Return the totals changed by the last load."""
        return _get_state_table(self.folder, TOTALS_STATE).batch(
            self._applied.count() - 1
        )

    def applied_loads(self) -> list[str]:
        return self._ledger()["loads"]

    def merge(self, load_id: str, load: EventHistory) -> bool:
        """Merge a load, unless one with this id has been applied. Returns whether it was new."""
        last_commit = self._ledger()
        spark = self.folder.spark
        if load_id in last_commit["loads"]:
            return False
        load_no = len(last_commit["loads"])
        self._begun.add(load_no, load=load_id)
        if (pending_load_id := self._begun[load_no]["load"]) != load_id:
            raise ValueError(
                f"the load {pending_load_id!r} was stopped, and must be repeated first"
            )
        origin = min(
            (ts for ts in (last_commit["origin"], load.origin) if ts is not None),
            default=None,
        )
        # An earlier first post can shift every tick boundary, which may change any link.
        ticks_shifted = (
            last_commit["origin"] is not None
            and (last_commit["origin"] - origin) % TICK_SECONDS != 0
        )
        with scratch_scope(spark):
            merger = _LoadMerger(self.folder, load, load_no)
            comments = merger.relink(
                tick_grid(origin),
                everything=ticks_shifted or last_commit["origin"] is None,
            )
            run_concurrently(
                spark,
                partial(merger.store_links, comments),
                partial(merger.store_totals, comments),
            )
        self._applied.add(
            load_no, loads=[*last_commit["loads"], load_id], origin=origin
        )
        return True

    def _ledger(self) -> dict:
        count = self._applied.count()
        return self._applied[count - 1] if count else {"loads": [], "origin": None}
