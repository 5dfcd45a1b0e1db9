import os
from pathlib import Path

import pytest

from raceline.learning import training
from raceline.operators import ordered
from raceline.plans.features.encoding import ModellingSets
from raceline.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Keep the working directory off the workers' sys.path, so they run without a copy of the package.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as patch:
        # Lower the thresholds so small test tables span multiple tasks, as large tables do on a cluster.
        patch.setattr(ordered, "MIN_SLICE_ROWS", 150)
        patch.setattr(training, "MIN_TASK_ROWS", 1_000)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_sets(spark, small_dir, tmp_path_factory) -> ModellingSets:
    return _load_modelling_sets(
        spark, small_dir, str(tmp_path_factory.mktemp("small-sets"))
    )


@pytest.fixture(scope="session")
def odd_sets(spark, odd_dir, tmp_path_factory) -> ModellingSets:
    return _load_modelling_sets(
        spark, odd_dir, str(tmp_path_factory.mktemp("odd-sets"))
    )


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def _load_modelling_sets(spark, data_dir: str, output_dir: str) -> ModellingSets:
    ModellingSets.build(spark, data_dir).write(output_dir)
    return ModellingSets.read(spark, output_dir)
