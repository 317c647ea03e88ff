"""The command line runs batch and streaming jobs."""

import os

from cohortscope.__main__ import main


def test_batch_and_stream_jobs(spark, sf0001, tmp_path):
    out = str(tmp_path / "clean")
    main(["clean-survey", "--input", sf0001, "--output", out])
    assert spark.read.parquet(os.path.join(out, "clean")).count() > 0
    store = str(tmp_path / "grades")
    main(["upsert-grades", "--input", sf0001, "--output", store])
    assert spark.read.parquet(store).count() > 0
    live = str(tmp_path / "live")
    main(["stream-grades", "--input", sf0001, "--output", live])
    assert spark.read.parquet(os.path.join(live, "store")).count() == spark.read.parquet(store).count()
    merged = str(tmp_path / "merged")
    main(["merge-sources", "--input", sf0001, "--output", merged, "--buckets", "3"])
    assert {r[0] for r in spark.read.parquet(merged).select("_bucket").distinct().collect()} == {0, 1, 2}
