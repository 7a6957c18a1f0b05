"""Session settings and scratch locations."""

from changeflow.session import REQUIRED_CONF, checkpoint_root, new_workspace, prepare


def test_required_settings_are_applied(spark):
    prepare(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_workspaces_live_under_the_checkpoint_root_and_never_repeat(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_web_ui_is_off(spark):
    assert spark.conf.get("spark.ui.enabled") == "false"
