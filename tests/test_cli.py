"""The command-line runner finds every job that takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect

from sparkwright.__main__ import jobs


def test_jobs_are_discovered_with_their_signature():
    found = jobs()
    assert {"credit_study", "default_rate_by_marriage_education", "feed_batch_line_count", "als_score_pairs"} <= set(found)
    for fn in found.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    assert "fit_saved_model" not in found
