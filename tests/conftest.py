import os

import pytest

from telegrid.session import create_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = create_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, given_dir):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_mission_tables(data_dir, layers_from=given_dir)
    return str(data_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Provide a callable returning the physical plans of checkpoints, writes, collects and explains since its last call."""
    df_class = type(spark.range(0))

    def with_explain(action):
        return lambda df, *args: df.explain() or action(df, *args)

    monkeypatch.setattr(df_class, "write", property(with_explain(df_class.write.fget)))
    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(df_class, name, with_explain(getattr(df_class, name)))
    return lambda: capsys.readouterr().out


def pytest_addoption(parser):
    parser.addoption(
        "--mission",
        help="check query results on this data folder instead of the awkward mission",
    )


@pytest.fixture(scope="session")
def mission_dir(request):
    return request.config.getoption("--mission", None) or request.getfixturevalue(
        "awkward_dir"
    )
