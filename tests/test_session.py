"""Session helpers."""

from __future__ import annotations

from meterline.session import ROCKSDB_STATE_STORE, build_session, new_work_path, shared_dir, use_utc

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_rocksdb_state_store_option(spark):
    before = spark.conf.get(PROVIDER, None)
    try:
        session = build_session(rocksdb_state=True)
        assert session.conf.get(PROVIDER) == ROCKSDB_STATE_STORE
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def test_work_paths_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark).rstrip("/")
    first, second = new_work_path(spark, "report"), new_work_path(spark, "report")
    assert first != second and first.startswith(base) and second.startswith(base)


def test_use_utc_pins_the_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
