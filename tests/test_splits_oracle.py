"""Time-ordered split and its profiles against reference SQL at sf0.01."""

import pytest

from guestlapse.plans import splits, splits_sql
from tests.helpers import assert_same_rows, duck

CASES = [
    ("time_aware_split", splits.time_aware_split_job, splits_sql.TIME_AWARE_SPLIT_SQL),
    ("split_profile", splits.split_profile_job, splits_sql.SPLIT_PROFILE_SQL),
    ("split_segment_mix", splits.split_segment_mix_job, splits_sql.SPLIT_SEGMENT_MIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, duck(sf001))


def test_master_csv_roundtrip(spark, sf001):
    from guestlapse.plans import features

    direct = features.master_dataset_job(spark, sf001)
    back = splits.master_csv_roundtrip_job(spark, sf001)
    assert back.columns == direct.columns
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
