import pickle
import subprocess
import sys
from collections.abc import Iterator

import pytest
from pyspark.serializers import CloudPickleSerializer

BARE_EXECUTOR_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id = lambda number: None
sys.modules["tallymill"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(scope="module", autouse=True)
def task_code_loads_without_the_package() -> Iterator[None]:
    """Check that every task closure a test module pickles can be unpickled without this package.

    Local workers start in the repository and can always import it, which would mask the dependency.
    """
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer: CloudPickleSerializer, task: object) -> bytes:
        payload = original_dumps(serializer, task)
        pickled_tasks.append(payload)
        return payload

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
        yield
    if pickled_tasks:
        command = [sys.executable, "-c", BARE_EXECUTOR_SCRIPT]
        result = subprocess.run(
            command, input=pickle.dumps(pickled_tasks), capture_output=True
        )
        assert result.returncode == 0, result.stderr.decode()
