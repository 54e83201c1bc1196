import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from rentscope.session import build_session

    state = tempfile.mkdtemp(prefix="rentscope-test-")
    s = build_session(
        "local[4]",
        app_name="rentscope-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": state,
        },
    )
    s.sparkContext.setCheckpointDir(state)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def tmp_tables(tmp_path):
    """Write small made-up tables as parquet files in a folder, like the real ones."""
    import pandas as pd

    def write(**tables):
        for name, rows in tables.items():
            pd.DataFrame(rows).to_parquet(
                tmp_path / f"{name}.parquet", index=False, coerce_timestamps="us"
            )
        return str(tmp_path)

    return write
