"""windows-1252 decoding is exact for every character the charset has."""

import csv
import io
import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from indicata.sources.csv import csv_scan_encoded

CP1252_CHARS = sorted(
    {bytes([b]).decode("cp1252", errors="ignore") for b in range(0x20, 0x100)} - {"", "\x7f"} | {"\n"}
)
TEXT = st.text(alphabet=CP1252_CHARS, max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_cp1252_text_survives(spark, rows):
    # Rows generated for the test.
    folder = tempfile.mkdtemp(prefix="cp1252-")
    buf = io.StringIO()
    writer = csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="\r\n")
    writer.writerow(["név", "€uro"])
    writer.writerows(rows)
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        fh.write(buf.getvalue().encode("cp1252"))
    df = csv_scan_encoded(spark, folder, "windows-1252", multi_line=True)
    assert df.columns == ["név", "€uro"]
    assert sorted(tuple(r) for r in df.collect()) == sorted(rows)
