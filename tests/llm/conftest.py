import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import build_session

    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
    s = build_session("corpus-tests", master="local[4]", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="corpus-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a small ``documents`` table from ``(doc_id, text)`` pairs."""

    def make(rows, partitions=3):
        full = [(i, t, "en", "made-up", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)

    return make
