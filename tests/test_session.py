"""Output and checkpoint folders follow the session settings."""

from __future__ import annotations

from webdelta.session import CHECKPOINT_CONF, OUTPUT_DIR_CONF, checkpoint_dir, join_path, output_dir


def test_output_dir_prefers_explicit_setting(spark, fresh_dir):
    before = spark.conf.get(OUTPUT_DIR_CONF)
    try:
        spark.conf.set(OUTPUT_DIR_CONF, fresh_dir + "/")
        assert output_dir(spark) == fresh_dir
        spark.conf.unset(OUTPUT_DIR_CONF)
        configured = spark.conf.get(CHECKPOINT_CONF)
        assert output_dir(spark) == configured.rstrip("/") + "/webdelta-tables"
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)


def test_checkpoint_dir_is_set_on_the_context(spark):
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_join_path_handles_uris():
    assert join_path("s3a://bucket/root/", "/a/", "b") == "s3a://bucket/root/a/b"
    assert join_path("/tmp/x", "y") == "/tmp/x/y"
