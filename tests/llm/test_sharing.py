import subprocess
import sys

import pyarrow as pa

from feedlake.llm.sharing import broadcast_with_code
from feedlake.llm.vocabulary import CommonWords

WORKER_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["feedlake"] = None
print(pickle.load(open(sys.argv[1], "rb")).find(pyarrow.array([b"rare", b"common"])))
"""


def test_broadcast_value_works_without_feedlake_installed(spark):
    broadcast = broadcast_with_code(
        spark, CommonWords(pa.table({"word": [b"common"], "count": [2]}))
    )
    assert subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT, broadcast._path], text=True
    ).split() == ["[-1", "0]"]
