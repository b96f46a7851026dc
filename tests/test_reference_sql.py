"""Every job with reference SQL agrees with it on the small and the odd tables."""

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.reference_sql import oracle_queries
from tests.compare import diff

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    ok, message = diff(getattr(jobs, name)(spark, data_dir), data_dir, oracle_queries()[name])
    assert ok, message
