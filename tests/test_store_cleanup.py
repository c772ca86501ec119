"""Clean-up of the store: what is removed, what stays readable, and what is left to others."""

import os

import pytest

from guestlapse.plans import maintenance
from guestlapse.sources.store import Store


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _update(spark, store, months, commit=True):
    """Stage made-up rows for some months and a small table, then commit them or stop before."""
    version = store.begin_update()
    rows = spark.createDataFrame([(version, m) for m in months], "id long, month string")
    written = store.stage_partitions("stays", rows, version, "month")
    n = store.stage("guests", spark.range(version), version)
    if commit:
        store.commit(version, f"update:{version}", [("guests", 0, n, n)], {"guests"}, {"stays": written})


def _contents(spark, root, version):
    store = Store(spark, root, until=version)
    return sorted(tuple(r) for r in store.read("stays", "id long").collect()), store.read("guests").count()


def test_only_unused_files_of_this_run_go(spark, tmp_path):
    root = str(tmp_path / "store")
    other = Store(spark, root)
    _update(spark, other, ["a", "b", "c"])
    store = Store(spark, root)
    _update(spark, store, ["a", "b", "c"])
    _update(spark, store, ["a"], commit=False)
    _update(spark, store, ["a"])
    _update(spark, store, ["b"])
    (tmp_path / "beside.parquet").write_text("not part of the store")
    before = {v: _contents(spark, root, v) for v in (3, 4)}
    present = _files(root)
    removed = store.clean_up(keep=2)
    assert {v: _contents(spark, root, v) for v in (3, 4)} == before
    gone = present - _files(root)
    # Version 2 still holds months b and c; its month a, its guests and the stopped attempt are unused.
    assert gone and removed.files >= len(gone) and removed.bytes > 0
    tables = [Store(spark, root, until=v).locations().values() for v in (3, 4)]
    used = tuple(f"{p}/" for paths in tables for p in paths)
    own = {f for f in _files(root) if "/_log/" not in f and "/v000001-" not in f}
    assert own and all(f.startswith(used) for f in own)
    # The first version was staged by another writer: it is named, not removed.
    assert len(removed.left) == 2 and all("/v000001-" in f for f in removed.left)
    again = store.clean_up(keep=2)
    assert (again.files, again.bytes, again.left) == (0, 0, removed.left)
    assert (tmp_path / "beside.parquet").exists()
    with pytest.raises(ValueError):
        store.clean_up(keep=0)


def test_states_after_the_weekly_refresh(spark, sf001):
    kept = {(r.state, r.table_name): r.row_count for r in maintenance.store_cleanup_job(spark, sf001).collect()}
    loaded = {t: spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in maintenance.STORE_TABLES}
    left = {r.table_name: r.remaining_rows for r in maintenance.weekly_refresh_job(spark, sf001).collect()}
    assert kept == {("previous", t): n for t, n in loaded.items()} | {("current", t): left[t] for t in loaded}
