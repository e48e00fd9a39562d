"""Session settings and working folders."""

from ordertide.config import SESSION_SETTINGS, prepare_session, shared_root, work_dir


def test_work_dirs_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/x-") and b.startswith(root.rstrip("/") + "/x-")


def test_prepare_session_sets_what_the_parsers_need(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    spark.conf.set(key, "false")
    prepare_session(spark)
    assert all(spark.conf.get(k) == v for k, v in SESSION_SETTINGS.items())
