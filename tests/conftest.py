import os
import shutil

import pytest

from curbcast.operators.forest import grow_forests
from curbcast.plans.ingest.run import STUDY_EXTRACTS, publish_extracts
from curbcast.session import build_session
from tests.town import build_town_dataset


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to expose accidental dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def town_dir(spark, tmp_path_factory) -> str:
    return build_town_dataset(tmp_path_factory.mktemp("town"))


@pytest.fixture(scope="module", params=["sample_dir", "town_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample dataset and the synthetic town dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_extracts(spark, tiny_data_dir, tmp_path_factory) -> str:
    extracts_dir = str(tmp_path_factory.mktemp("tiny_extracts"))
    publish_extracts(spark, tiny_data_dir, extracts_dir, STUDY_EXTRACTS)
    return extracts_dir


@pytest.fixture
def used_output_dir(tiny_extracts, tmp_path) -> str:
    """Return an output directory that already contains completed extracts from a run on different input."""
    shutil.copytree(tiny_extracts, tmp_path / "used" / "extracts")
    return str(tmp_path / "used")


@pytest.fixture
def few_trees(monkeypatch):
    """Limit each forest to 12 trees while still searching the full hyperparameter grid."""

    def train_small_forests(examples, grid, seed):
        return grow_forests(examples, grid._replace(trees=12), seed)

    for module in ("counts", "alarms"):
        monkeypatch.setattr(
            f"curbcast.plans.snow.{module}.grow_forests", train_small_forests
        )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution on large data."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


@pytest.fixture
def collected_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of every Arrow table that the test collects to the driver."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return sizes
