"""Session helpers: shared folder resolution and job folders."""

import os

import pytest

from adlens.session import RECOMMENDED_CONF, keep_newest, new_job_dir, remove_job_dir, scratch_tables, shared_dir, stage_table


def test_shared_dir_comes_from_the_session(spark):
    found = shared_dir(spark)
    assert found and found == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_job_dir(spark, "x"), new_job_dir(spark, "x")
    assert a != b and a.startswith(found + "/adlens/x/")


def test_scratch_tables_go_with_their_block(spark, tmp_path):
    with scratch_tables(spark):
        outer = stage_table(spark.range(3), "x").inputFiles()[0].removeprefix("file:")
        with scratch_tables(spark):
            inner = stage_table(spark.range(3), "x").inputFiles()[0].removeprefix("file:")
            assert os.path.exists(inner)
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert not os.path.exists(outer)
    with pytest.raises(ValueError):
        remove_job_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_only_the_newest_versions_stay(spark, tmp_path):
    written = []
    for version in (0, 1, 1, 2, 3):
        written.append(f"{tmp_path}/v={version}")
        spark.range(1).write.mode("overwrite").parquet(written[-1])
        keep_newest(spark, written, newest=2)
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == ["v=2", "v=3"]


def test_recommended_settings_do_not_change_write_semantics():
    assert "spark.sql.sources.partitionOverwriteMode" not in RECOMMENDED_CONF
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"


class _Session:
    """A stand-in session with no checkpoint folder set (made up for the test)."""

    def __init__(self, warehouse):
        self.set_to = None
        self.settings = {"spark.sql.warehouse.dir": warehouse} if warehouse else {}
        outer = self

        class Context:
            @staticmethod
            def getCheckpointDir():
                return outer.set_to

            @staticmethod
            def setCheckpointDir(folder):
                outer.set_to = folder

        class Conf:
            @staticmethod
            def get(key, default=None):
                return outer.settings.get(key, default)

        self.sparkContext = Context()
        self.conf = Conf()


def test_unset_shared_dir_falls_back_to_the_warehouse():
    session = _Session("hdfs://nn/warehouse/")
    assert shared_dir(session) == "hdfs://nn/warehouse/adlens_checkpoints"
    assert session.set_to == "hdfs://nn/warehouse/adlens_checkpoints"


def test_no_storage_at_all_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session(None))
