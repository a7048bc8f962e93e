"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from skytally.__main__ import _catalogue, main


def test_catalogue_holds_runnable_jobs():
    jobs = _catalogue()
    assert "airline_with_most_flights" in jobs and "extract_flight_snapshot" in jobs
    assert "run_extract" not in jobs and "extract_tables" not in jobs


def test_run_writes_parquet(spark, small_dir, scratch, capsys):
    out = f"{scratch}/busiest_routes"
    assert main(["run", "busiest_routes", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 20
    assert main(["list"]) == 0
    assert "busiest_routes" in capsys.readouterr().out
