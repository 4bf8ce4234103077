"""Committed stages make reruns resume; the estimate stays within its bound."""

import tempfile

import pytest

from compare import diff
from webcells.plans import cell_jobs, index_jobs
from webcells.plans.storage import JobRun
from webcells.sources.delimited import parse_lines, read_delimited
from webcells.plans.text_jobs import STUDENT_SCHEMA
from webcells.sources.tables import roster_lines


def test_rank_steps_resume_from_last_committed_step(spark, sf0001):
    run = JobRun(spark, "resume-test")
    index_jobs.pagerank_iterated(spark, sf0001, steps=2, run=run)
    assert run.done("ranks-2") and not run.done("ranks-3")
    resumed = index_jobs.pagerank_iterated(spark, sf0001, steps=3, run=run).collect()
    fresh = index_jobs.pagerank_iterated(spark, sf0001, steps=3).collect()
    assert not diff(resumed, fresh)


def test_converged_resume_keeps_step_count(spark, sf0001):
    run = JobRun(spark, "converge-resume-test")
    first = index_jobs.pagerank_converged(spark, sf0001, run=run).collect()
    again = index_jobs.pagerank_converged(spark, sf0001, run=run).collect()
    assert not diff(first, again)
    assert len({r.steps for r in first}) == 1 and first[0].steps > 1


def test_rerun_of_a_committed_batch_returns_the_same_table(spark, sf0001):
    run = JobRun(spark, "apply-test", run_id="fixed")
    one = cell_jobs.apply_mutation_batch(spark, sf0001, run=run).collect()
    two = cell_jobs.apply_mutation_batch(spark, sf0001, run=JobRun(spark, "apply-test", run_id="fixed",
                                                                    root=run.dir.rsplit("/", 2)[0])).collect()
    assert not diff(one, two)


def test_approximate_counts_within_two_percent(spark, sf001):
    exact = {r.table_name: r.n_rows for r in cell_jobs.table_row_counts(spark, sf001).collect()}
    approx = {r.table_name: r.n_rows_estimate for r in cell_jobs.approx_table_row_counts(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.02 * n, name


def test_text_files_read_like_lines(spark, sf0001):
    lines = roster_lines(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="webcells-text-")
    lines.orderBy("file_name", "line_no").select("line").coalesce(1).write.mode("overwrite").text(folder)
    from_files = read_delimited(spark, folder, STUDENT_SCHEMA).collect()
    from_lines = parse_lines(lines, STUDENT_SCHEMA).collect()
    assert not diff(from_files, from_lines)


def test_text_table_keeps_rejected_rows_after_a_stop(spark, odd, monkeypatch):
    from webcells.plans import text_jobs

    run = JobRun(spark, "text-table-stop-test")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(text_jobs, "write_delimited", stopped)
        text_jobs.write_delimited_table(spark, odd, run)
    lines = text_jobs.write_delimited_table(spark, odd, run)
    assert spark.read.text(run.committed("text")).count() == lines.where("not rejected").count()
    kept = run.read("rejected")
    assert kept.columns == ["file_name", "line_no", "id", "name"]
    assert kept.count() == lines.where("rejected").count()


def test_converging_ranks_go_on_from_the_last_step(spark, sf0001):
    from webcells.plans import index_jobs

    whole = index_jobs.pagerank_converged(spark, sf0001, tol=1e-2)
    run = JobRun(spark, "converging-stop-test")
    index_jobs.pagerank_converged(spark, sf0001, tol=1e-2, max_steps=2, run=run)
    resumed = index_jobs.pagerank_converged(spark, sf0001, tol=1e-2, run=run)
    # Sums may be added in another order, which shows in the last digits.
    exact = lambda df: {(r.url, round(r["rank"], 6), r.steps) for r in df.collect()}
    assert exact(resumed) == exact(whole)
