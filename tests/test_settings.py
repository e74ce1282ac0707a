"""Job settings and Spark settings."""

import pytest

from tagtide import IngestPolicy, Windows
from tagtide.session import session_defaults


@pytest.mark.parametrize("fields", [{"slide": 0}, {"slide": 61}, {"lateness": -1}])
def test_rejects_invalid_window_settings(fields):
    with pytest.raises(ValueError):
        Windows(**fields)


@pytest.mark.parametrize(
    "fields",
    [
        {"max_attempts": 0},
        {"default_cursor": "2011"},
        {"default_cursor": "2011-1-1 0:0:0"},
    ],
)
def test_rejects_invalid_ingest_policy(fields):
    with pytest.raises(ValueError):
        IngestPolicy(**fields)


def test_session_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("chosen", "by the user")
    with session_defaults(session, {"chosen": "default", "open": "default"}):
        assert (session.conf.get("chosen"), session.conf.get("open")) == (
            "by the user",
            "default",
        )
    assert (session.conf.get("chosen"), session.conf.get("open", None)) == (
        "by the user",
        None,
    )
