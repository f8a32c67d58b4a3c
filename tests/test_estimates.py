"""Test that estimates stay within their documented error bounds."""

import pytest

from granary.audits.notifications import find_hot_files
from granary.jobs.paced_load import Wave, load_in_waves, estimate_remaining_seconds
from granary.queries import documents
from tests.brute_force.common import group_by, parse_json
from tests.brute_force.documents import bulk_document_load
from tests.support import RUN_TIME


def _assert_hot_files(rows, exact_counts):
    total = exact_counts.total()
    estimates = {key: estimate for key, estimate, _ in rows}
    assert {row[2] for row in rows} == {total}
    assert all(
        key in estimates
        for key, count in exact_counts.items()
        if count >= 0.002 * total
    )
    assert all(
        exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])
        for key, estimate in estimates.items()
    )


def test_remaining_time_estimate_is_robust_to_outlier_wave():
    waves = [
        Wave(i, 1, n_files, 0) for i, n_files in enumerate([100, 200, 100, 300, 50])
    ]
    assert estimate_remaining_seconds(waves, [1.0]) == pytest.approx(6.5)
    assert estimate_remaining_seconds(waves, [30.0, 2.0, 1.0]) == pytest.approx(3.5)
    assert estimate_remaining_seconds(waves, [1.0] * 5) == 0
