"""Files in a folder for each user: the same as Spark's own writers make, without what these add on a local disk."""

from pathlib import Path

import pytest
from ledgerspark.session import prepare

# Made-up messages with what files must keep: quotes, line breaks, outer spaces, and owners that are no plain folder names.
ROWS = [(1, "u/1=%", "2025-01-02 10:00:00", 5.5, '  two  spaces, "q"  '), (2, "u/1=%", "2025-01-03 10:00:00", 7.0, "a\nb"),
        (3, "u/1=%", "2025-01-03 10:00:00", 1e9, ""), (4, None, "2025-01-01 00:00:00", 1.005, "₹ é"), (5, "", "2024-12-31 00:00:00", 2.0, None),
        (6, "u2", "2025-01-01 00:00:00", 0.0, "x")]


def contents(root) -> dict[str, list[str]]:
    """The texts of the visible files in each folder."""
    found = {}
    for file in sorted(Path(root).rglob("part-*")):
        found.setdefault(str(file.parent.relative_to(root)), []).append(file.read_bytes().decode())
    return found


def test_many_small_files_share_a_task(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i}.txt").write_text("x\n")
    assert prepare(spark).read.text(str(tmp_path)).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
