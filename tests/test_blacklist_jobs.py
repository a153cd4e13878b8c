"""Rule and blacklist jobs against the DuckDB statement of the same results."""

import pytest

from simguard.plans import blacklist_jobs as bj
from tests.conftest import assert_same_rows, oracle_rows, rows_of

CASES = [
    (bj.rule_bypass, bj.RULE_BYPASS_SQL, False),
    (bj.rule_device_rotation, bj.RULE_DEVICE_ROTATION_SQL, False),
    (bj.rule_stationary, bj.RULE_STATIONARY_SQL, False),
    (bj.rule_burst, bj.RULE_BURST_SQL, False),
    (bj.rule_offnet, bj.RULE_OFFNET_SQL, False),
    (bj.rule_flags, bj.RULE_FLAGS_SQL, False),
    (bj.rule_short_calls, bj.RULE_SHORT_CALLS_SQL, False),
    (bj.vote_labels, bj.VOTE_LABELS_SQL, False),
    (bj.broad_blacklist_run, bj.BROAD_BLACKLIST_SQL, True),
    (bj.strict_blacklist_run, bj.STRICT_BLACKLIST_SQL, False),
    (bj.volume_blacklist_run, bj.VOLUME_BLACKLIST_SQL, True),
    (bj.list_labels, bj.LIST_LABELS_SQL, False),
    (bj.cell_hotspots, bj.CELL_HOTSPOTS_SQL, False),
    (bj.blacklist_overlap, bj.BLACKLIST_OVERLAP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_oracle(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, data_dir)), oracle_rows(data_dir, sql), ordered)


def test_strict_list_fires(spark, sf_mid):
    assert bj.strict_blacklist_run(spark, sf_mid).count() > 0
