import importlib
import os
import threading
from pathlib import Path

import pytest

from leadlens import build_session, configure

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Neither UTC nor the business time zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def example_settings():
    configure(importlib.import_module("tests.support").EXAMPLE_SETTINGS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def spooled_plans(monkeypatch, capsys):
    """Patch a module's `spooled` or `checkpointed` to capture the physical plan of each DataFrame passed to it."""

    def capture_plans(target: str) -> list[str]:
        module_name, _, func_name = target.rpartition(".")
        original_func = getattr(importlib.import_module(module_name), func_name)
        plans = []
        explain_lock = threading.Lock()

        def wrapper(df):
            with explain_lock:
                df.explain()
                plans.append(capsys.readouterr().out)
            return original_func(df)

        monkeypatch.setattr(target, wrapper)
        return plans

    return capture_plans
