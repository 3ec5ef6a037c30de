"""Tests for settings, scratch directories and session helpers."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from newsift.errors import SettingsError
from newsift.session import run_concurrently, session_options
from newsift.settings import Settings
from newsift.sources import files
from newsift.sources.parquet import write_table
from newsift.sources.scratch import shared_root, temporary_folder


def make_mock_cluster_session(conf):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_settings_file_overrides_only_specified_keys():
    settings = Settings.from_toml("[tfidf]\nc = 0.5\nmin_df = 0.01\n[split]\nseed = 7")
    assert settings == Settings().changed("tfidf", c=0.5, min_df=0.01).changed(
        "split", seed=7
    )
    assert settings.changed("tfidf", c=None) == settings


@pytest.mark.parametrize(
    "document",
    [
        "seed = 1",
        "[other]",
        "[tfidf]\nsize = 1",
        "[tfidf]\nc = 0",
        "[split]\nval_size = 0.9",
        "[[",
    ],
)
def test_invalid_settings_are_rejected(document):
    with pytest.raises(SettingsError):
        Settings.from_toml(document)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_root(make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_root(make_mock_cluster_session({}))


def test_temporary_folder_uses_shared_root_and_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "test") as folder:
        files.write_json(spark, f"{folder}/a.json", {"a": 1})
        assert folder.startswith(shared_root(spark))
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
    assert not files.exists(spark, folder) and files.exists(spark, shared_root(spark))


def test_table_is_overwritten_only_on_successful_write(spark, tmp_path):
    path = str(tmp_path / "part=1")
    original_df = write_table(spark.range(2), path)
    with pytest.raises(PySparkException, match="stopped"):
        write_table(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"), path
        )
    write_table(original_df.selectExpr("id + 10 AS id"), path)
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [(10, 1), (11, 1)]
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert sorted(spark.read.parquet(str(backup_path)).collect()) == [(0,), (1,)]


def test_session_options_are_restored(spark):
    original_conf = spark.conf.getAll
    with session_options(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.newsift.other": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
