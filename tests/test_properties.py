"""Results that must not depend on how the data is partitioned."""

import pytest

from ledgerloom.plans.build import landing_after_feed, monthly_revenue_from_feed, read_input, silver_from_landing


@pytest.fixture(scope="module")
def tables(spark, data_root):
    data_dir = f"{data_root}/odd"
    return read_input(spark, data_dir, "landing_txn"), read_input(spark, data_dir, "txn_feed")


def run_all(spark, landing, feed):
    silver = sorted(silver_from_landing(landing).collect())
    loaded = sorted(landing_after_feed(landing, feed)[0].collect())
    monthly = sorted(monthly_revenue_from_feed(spark, feed).collect())
    return silver, loaded, monthly


def test_partitioning_does_not_change_results(spark, tables):
    landing, feed = tables
    base = run_all(spark, landing, feed)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts, shuffle in [(1, "1"), (7, "3"), (13, "17")]:
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            got = run_all(spark, landing.repartition(parts), feed.repartition(parts))
            assert got == base, (parts, shuffle)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
