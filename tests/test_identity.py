import pytest

from tellerscope.plans import identity
from tests.compare import assert_same

CASES = [
    (identity.enriched_accounts_job, identity.ENRICHED_ACCOUNTS_SQL),
    (identity.normalized_phones_job, identity.NORMALIZED_PHONES_SQL),
    (identity.shared_phone_numbers_job, identity.SHARED_PHONE_NUMBERS_SQL),
    (identity.shared_identity_documents_job, identity.SHARED_IDENTITY_DOCUMENTS_SQL),
    (identity.identity_gaps_job, identity.IDENTITY_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)
