"""Batches of texts in worker processes."""

import re
import subprocess
import sys

PASS = """
import pyarrow as pa
from indicata.llm.fingerprints import slices

def resident():
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) for line in status if line.startswith("RssAnon")) // 1024

def batches():
    for k in range(6):
        parts = [pa.array([chr(97 + k) * 5000] * 2000) for _ in range(8)]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(parts)], ["text"])

before, rows = resident(), 0
for part in slices(batches(), "text"):
    rows += part.num_rows
del part
print(rows, resident() - before)
"""


def test_memory_of_batches_that_are_done_is_given_back():
    made = subprocess.run([sys.executable, "-c", PASS], capture_output=True, text=True, check=True).stdout
    rows, megabytes = map(int, re.findall(r"-?\d+", made))
    assert rows == 6 * 16_000
    assert megabytes < 120
