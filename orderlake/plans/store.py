"""The stored commerce tables that reports share: version tables and marts.

Each table is built when a report first asks for it: version tables from the order documents, of which each parses
only its own part, and marts from version tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import files
from orderlake.operators.stored import BucketedTable, DayTable, ddl
from orderlake.operators.versions import merge_versions
from orderlake.plans.layout import MART_LAYOUT
from orderlake.plans.marts import CommerceMarts, CurrentState
from orderlake.plans.normalize import SPECS, version_table
from orderlake.session import work_dir
from orderlake.sources.order_payloads import PARTS, parsed_observations

#: Input that one bucket of a version table stands for. Order documents take ten times as much in memory as in files.
BUCKET_BYTES = 1 << 25
MIN_BUCKETS = 8
#: Loads of a version table that are kept apart; one more puts them into one.
LOADS = 8
#: Buckets for which a day of a mart gets a file more.
BUCKETS_A_FILE = 1024


#: Marts in steps: each is built from version tables and marts of earlier steps. With the tables each needs itself.
MART_STEPS: list[dict[str, list[str]]] = [
    {"orders": ["orders"], "refunds": ["refunds"],
     "order_lifecycle_snapshot": ["orders", "transactions", "refunds", "fulfillments", "fulfillment_events"]},
    {"order_items": ["order_items", "discount_allocations"], "payment_transactions": ["transactions"], "fulfillments": ["fulfillments"]},
    {"refund_items": ["refund_items"], "fulfillment_items": ["fulfillment_items"], "fulfillment_events": ["fulfillment_events"]},
]


def together(build: Callable[[str], object], names: Iterable[str]) -> None:
    """Run independent builds side by side, so that small ones share the task slots."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(build, names))


def buckets_for(raw: DataFrame) -> int:
    """Buckets for tables made from ``raw``, by the size that Spark estimates for it: a power of two."""
    size = int(str(raw._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(MIN_BUCKETS, 1 << max(0, (size // BUCKET_BYTES).bit_length()))


class StoredState(CurrentState):
    """Version tables kept bucketed by business key, so that current rows are picked without a shuffle."""

    def __init__(self, raw: DataFrame, root: str):
        super().__init__(raw)
        self.root, self.spark, self.buckets = root, raw.sparkSession, buckets_for(raw)
        # Rows bucketed by the first column of a wider join key already lie together.
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")

    def table(self, name: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.root}/versions/{name}", SPECS[name].key[:1], self.buckets)

    def observations(self, parts: Iterable[str] = tuple(PARTS)) -> DataFrame:
        """Usable order documents of all observations, with the parts asked for."""
        return parsed_observations(self.raw, parts)

    def merge(self, name: str, versions: DataFrame) -> None:
        """Merge versions into the stored table by key and content. Equal loads change nothing."""
        self.table(name).append(versions)
        self._versions.pop(name, None)
        if len(self.table(name).loads()) > LOADS:
            self.compact(name)
        self._current.pop(name, None)

    def compact(self, name: str) -> None:
        """Put all loads of a version table into one, which is read without a shuffle."""
        self.table(name).append(self.versions(name), replace=True)
        self._versions.pop(name, None)
        self._current.pop(name, None)

    def versions(self, table: str) -> DataFrame:
        if table not in self._versions:
            stored, spec = self.table(table), SPECS[table]
            if not stored.loads():
                stored.append(version_table(self.raw, table))
            rows = stored.read()
            several = len(stored.loads()) > 1
            self._versions[table] = merge_versions(rows.limit(0), rows, spec.key, spec.business) if several else rows
        return self._versions[table]


class StoredMarts(CommerceMarts):
    """Marts kept in their layout: partitioned by business day, sorted by key."""

    state: StoredState

    def load(self, names: Iterable[str]) -> None:
        """Build the marts that are not stored yet, and their version tables, as far as possible at the same time."""
        missing = {n for n in names if n not in self._cache}
        tables = sorted({t for step in MART_STEPS for mart, needs in step.items() if mart in missing for t in needs})
        together(self.state.versions, tables)
        for step in MART_STEPS:
            together(self.mart, [mart for mart in step if mart in missing])

    def _get(self, name, build):
        if name not in self._cache and name in MART_LAYOUT:
            built = build()
            time_col, key = MART_LAYOUT[name]
            table = DayTable(self.state.spark, f"{self.state.root}/marts/{name}", time_col, key,
                             1 + self.state.buckets // BUCKETS_A_FILE)
            if not table.exists():
                table.merge(built)
            self._cache[name] = table.read(ddl(built)).select(*built.columns)
        return super()._get(name, build)


#: Marts that this process has opened, so that later reports need not list their files again.
_OPEN: dict[str, StoredMarts] = {}


def shared_marts(spark: SparkSession, raw: DataFrame, source: str) -> StoredMarts:
    """The marts of one source, shared by all reports of a Spark application.

    They lie in the work folder under a name made from the application, the source and the state of its files, so a
    changed source gets new tables.
    """
    key = f"{spark.sparkContext.applicationId} {files.state(spark, source)} {source}"
    root = f"{work_dir(spark)}/commerce-{hashlib.sha256(key.encode()).hexdigest()[:16]}"
    if root not in _OPEN or _OPEN[root].state.spark is not spark:
        _OPEN[root] = StoredMarts(StoredState(raw, root))
    return _OPEN[root]
