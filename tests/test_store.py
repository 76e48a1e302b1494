"""Tests that store commits are atomic and leave earlier versions intact."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.building import make_df, table
from tests.comparing import rows
from tillback.sources.scratch import materialize, get_shared_folder, workspace
from tillback.sources.store import Store, StoreConflictError


def make_id_text_df(spark, *values):
    return make_df(spark, values, id="bigint", text="string")


def commit(store, method, *args):
    draft = store.draft()
    getattr(draft, method)(*args)
    draft.commit()


def test_writes_become_visible_atomically_on_commit(spark, store):
    draft = store.draft()
    draft.append("a", make_id_text_df(spark, (1, "x")))
    draft.append("b", make_id_text_df(spark), ["text"])
    assert not store.latest().has("a")
    with pytest.raises(KeyError):
        store.read("a")

    draft.commit("job", 3)
    version = Store(spark, store.root).latest()
    assert (rows(version.read("a")), rows(version.read("b"))) == ([(1, "x")], [])
    assert version.finished("job", 3)
    assert not version.finished("job", 4) and not version.finished("other")


def test_previous_version_remains_readable(spark, store):
    commit(store, "append", "t", make_id_text_df(spark, (1, "old")))
    commit(store, "append", "t", make_id_text_df(spark, (2, "old")))
    previous_version = store.latest()
    commit(store, "replace", "t", previous_version.read("t").filter("id = 2"))
    assert rows(store.read("t")) == [(2, "old")]
    assert rows(previous_version.read("t")) == [(1, "old"), (2, "old")]


def test_old_commit_markers_can_be_expired(spark, store):
    for row_id in range(3):
        commit(store, "replace", "t", make_id_text_df(spark, (row_id, "x")))
    Path(store.root, "_commits", "0000000001.json").unlink()
    commit(store, "append", "t", make_id_text_df(spark, (3, "x")))
    assert rows(store.read("t")) == [(2, "x"), (3, "x")]


def test_latest_upsert_wins_before_and_after_compaction(spark, store):
    commit(store, "upsert", "t", make_id_text_df(spark, (1, "a"), (2, "a")), ["id"])
    commit(store, "upsert", "t", make_id_text_df(spark, (2, None), (3, "b")), ["id"])
    assert rows(store.read("t")) == [(1, "a"), (2, None), (3, "b")]

    store.compact("t")
    assert len(store.latest().tables["t"].folders) == 1
    commit(store, "upsert", "t", make_id_text_df(spark, (1, "c")), ["id"])
    assert rows(store.read("t")) == [(1, "c"), (2, None), (3, "b")]


def test_only_unreferenced_folders_are_superseded(spark, store):
    def get_folder(df):
        return str(Path.from_uri(df.inputFiles()[0]).parent)

    abandoned_folder = get_folder(
        store.draft().append("t", make_id_text_df(spark, (1, "stopped")))
    )
    commit(store, "append", "t", make_id_text_df(spark, (1, "old")))
    replaced_folder = get_folder(store.read("t"))
    commit(store, "replace", "t", make_id_text_df(spark, (1, "current")))
    store.draft("running").append("t", make_id_text_df(spark, (2, "in progress")))
    assert store.superseded_folders() == sorted([abandoned_folder, replaced_folder])


def test_second_concurrent_commit_raises_conflict(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.append("t", make_id_text_df(spark, (1, "first")))
    second_draft.append("t", make_id_text_df(spark, (1, "second")))
    first_draft.commit()
    with pytest.raises(StoreConflictError):
        second_draft.commit()
    assert rows(store.read("t")) == [(1, "first")]


def test_draft_resumes_only_with_same_key_and_base_version(spark, store):
    store.draft("run").append("t", make_id_text_df(spark, (1, "x")))
    resumed_draft = store.draft("run")
    assert resumed_draft.holds("t") and rows(resumed_draft.written("t")) == [(1, "x")]
    assert not store.draft("another run").holds("t")
    store.draft().commit()
    assert not store.draft("run").holds("t")


def test_append_rejects_schema_mismatch(spark, store):
    commit(store, "append", "t", make_id_text_df(spark, (1, "x")))
    with pytest.raises(ValueError, match="cannot add"):
        store.draft().append("t", table(spark, "shop"))


def test_scratch_tables_use_shared_folder_and_workspace_cleans_up_only_its_own_files(
    spark,
):
    shared_folder = get_shared_folder(spark)
    assert shared_folder == spark.conf.get(
        "spark.checkpoint.dir", shared_folder
    ).rstrip("/")

    outer_df = materialize(make_id_text_df(spark, (1, "x")))
    with workspace(spark):
        (file,) = materialize(outer_df).inputFiles()
        assert (
            shared_folder.removeprefix("file:") in file and Path.from_uri(file).exists()
        )
    assert not Path.from_uri(file).exists()
    assert rows(outer_df) == [(1, "x")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
