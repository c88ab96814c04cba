"""Plan shape: broadcast dimension joins, filters reaching the scan, no Python evaluation."""

import io
from contextlib import redirect_stdout

from quotehouse.plans import datasets


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_broadcast_the_company_dimension(spark, sf001):
    text = plan_text(datasets.best_performers_month(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # The month becomes a date_id range pushed to the Parquet scan.
    assert "PushedFilters" in text and "GreaterThanOrEqual(date_id" in text


def test_no_python_evaluation_in_jobs(spark, sf001):
    for name in ("clean_prices", "parse_price_bars", "accept_price_payloads", "watermark_discards", "most_volatile"):
        text = plan_text(getattr(datasets, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_cleaning_shuffles_only_on_its_keys(spark, sf001):
    text = plan_text(datasets.clean_prices(spark, sf001))
    # The current-object choice and the per symbol-day choice are aggregates with map-side parts.
    assert text.count("partial_max") >= 1 and text.count("partial_min") >= 1
    assert "hashpartitioning(symbol" in text
