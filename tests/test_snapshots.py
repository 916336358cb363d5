"""Table versions."""

from __future__ import annotations

from ledgerlens.sources import snapshots


def test_newest_version_wins(spark, tmp_path):
    table = str(tmp_path / "t")
    assert snapshots.read_latest(spark, table) is None
    snapshots.write_version(spark.range(3), table)
    snapshots.write_version(spark.range(5), table)
    assert snapshots.read_latest(spark, table).count() == 5  # the newest committed version wins
