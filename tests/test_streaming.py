"""The streaming harvest writes the same rows as the batch harvest."""

from __future__ import annotations

import shutil

from terrasift.jobs import harvest as HJ
from terrasift.streaming.harvest import start_harvest_stream


def test_stream_matches_batch(spark, odd_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{odd_dir}/cells.parquet", landing / "part-0.parquet")
    out = tmp_path / "out"
    q = start_harvest_stream(spark, str(landing), odd_dir, str(out), checkpoint=str(tmp_path / "ckpt"),
                             available_now=True)
    q.awaitTermination(300)
    got = spark.read.parquet(str(out)).select("file_id", "row_no").orderBy("file_id", "row_no").collect()
    want = HJ.harvest_territory_rows(spark, odd_dir).select("file_id", "row_no").orderBy("file_id", "row_no").collect()
    assert got == want and got
