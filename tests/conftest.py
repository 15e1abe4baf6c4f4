import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers started by Spark import the package from the repository too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (str(ROOT), os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from personyear.session import OUTPUT_DIR_CONF, build_session
    session = build_session("local[4]", app_name="personyear-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(OUTPUT_DIR_CONF, None):
        session.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="personyear-test-out-"))
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="personyear-test-")
