import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pulsewire.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        app_name="pulsewire-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.ui.showConsoleProgress": "false",
               "spark.driver.memory": "8g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
