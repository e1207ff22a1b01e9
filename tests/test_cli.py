"""The command line lists every job and describes each one."""

from __future__ import annotations

from revlens.__main__ import available_jobs, describe, main


def test_lists_jobs_with_descriptions(capsys):
    jobs = available_jobs()
    assert {"yearly_summary", "refresh_orders_from_feed", "dashboard_snapshot"} <= set(jobs)
    assert "output_dir" not in jobs
    assert all(describe(name, fn) for name, fn in jobs.items())
    assert main(["--list"]) == 0
    assert "yearly_summary" in capsys.readouterr().out
