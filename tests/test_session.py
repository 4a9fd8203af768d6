"""The shared working folder and the session profile."""

from cardwatch import session


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get(session.CHECKPOINT_CONF)
    assert session.shared_dir(spark) == configured.rstrip("/")
    a, b = session.fresh_dir(spark, "job"), session.fresh_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/") + "/job-")


def test_utc_is_pinned(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_command_line_lists_and_runs_jobs(spark, tmp_dir, capsys):
    from cardwatch.plans import __main__ as cli
    from frames import data_dir

    assert "risk_alerts" in cli.job_names() and "hot_users" not in cli.job_names()
    assert cli.main(["--list"]) == 0
    assert "risk_alerts" in capsys.readouterr().out
    # The runner applies its settings to the running session; restore them afterwards.
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.streaming.stateStore.providerClass",
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert cli.main(["late_arrivals", data_dir("sf0.001"), f"{tmp_dir}/out"]) == 0
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spark.read.parquet(f"{tmp_dir}/out").count() > 0
