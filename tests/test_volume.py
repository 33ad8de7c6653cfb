import pytest

from tellerscope.plans import volume
from tellerscope.sources import Tables
from tests.compare import assert_same, rows_of_spark

CASES = [
    (volume.parse_competitor_exports_job, volume.PARSE_COMPETITOR_EXPORTS_SQL),
    (volume.competitor_daily_volume_job, volume.COMPETITOR_DAILY_VOLUME_SQL),
    (volume.internal_daily_volume_job, volume.INTERNAL_DAILY_VOLUME_SQL),
    (volume.volume_comparison_job, volume.VOLUME_COMPARISON_SQL),
    (volume.competitor_feed_refresh_job, volume.COMPETITOR_FEED_REFRESH_SQL),
    (volume.market_share_daily_job, volume.MARKET_SHARE_DAILY_SQL),
    (volume.rolling_7day_volume_job, volume.ROLLING_7DAY_VOLUME_SQL),
    (volume.mutual_wallets_job, volume.MUTUAL_WALLETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_fill_does_not_depend_on_chunking(spark, root):
    exports = Tables(spark, root).competitor_exports
    whole = sorted(rows_of_spark(volume.parse_competitor_exports(exports)), key=repr)
    chunked = sorted(rows_of_spark(volume.parse_competitor_exports(exports.repartition(7), chunk_rows=5)), key=repr)
    assert whole == chunked
