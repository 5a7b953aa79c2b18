from contextlib import contextmanager

import pytest

from fenceline.session import build_session, ensure_checkpoint_dir
from fenceline.sources import filesystem
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to catch timestamps that are incorrectly converted via the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    ensure_checkpoint_dir(session)
    return session


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(params=["given", "odd"])
def data_dir(request, odd_tables):
    return get_test_data_dir("sf0.01") if request.param == "given" else odd_tables


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch):
    """Run a test twice: with the default size thresholds, then with low ones that force the large-input code paths."""
    if request.param == "large":
        monkeypatch.setattr("fenceline.operators.joins.MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr("fenceline.operators.outliers.MAX_GROUP_IN_ARRAY", 5)
        monkeypatch.setattr("fenceline.operators.outliers.MAX_TALLY_IN_TASK", 8)
        monkeypatch.setattr("fenceline.operators.ranking.MAX_ROWS_IN_ONE_TASK", 0)
        monkeypatch.setattr("fenceline.operators.selection.MAX_ROWS_BY_VALUE", 5)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that simulates a job failure between writing a table's data and committing it."""

    @contextmanager
    def inject_commit_failure(table_name: str):
        create_text = filesystem.create_text

        def create_text_or_fail(spark, path, text):
            if f"/{table_name}/" in path:
                raise InterruptedError
            create_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "create_text", create_text_or_fail)
            yield

    return inject_commit_failure
