"""Test temporary session settings and concurrent Spark actions."""

import pytest

from tests.support import Stop, new_session
from wardstar.session import default_settings, run_concurrently


def test_default_settings_preserve_session_overrides_and_revert_on_exit(spark):
    session = new_session(spark, {"spark.wardstar.chosen": "by the user"})

    def get_conf_values():
        return [
            session.conf.get(f"spark.wardstar.{name}", None)
            for name in ("chosen", "open")
        ]

    with default_settings(
        session, {"spark.wardstar.chosen": "default", "spark.wardstar.open": "default"}
    ):
        assert get_conf_values() == ["by the user", "default"]
    assert get_conf_values() == ["by the user", None]


def test_concurrent_results_preserve_submission_order(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in (1_000, 1, 20)]
    ) == [1_000, 1, 20]


def test_action_error_is_raised_only_after_other_actions_finish(spark):
    counts = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, [fail, lambda: counts.append(spark.range(3).count())])
    assert counts == [3]
