"""After a complete erasure the audit finds nothing."""

import uuid

from riskwise.operators.privacy import erasure_audit
from riskwise.plans.privacy_jobs import gdpr_erasure
from riskwise.sources.sinks import read_published
from riskwise.sources.tables import Tables


def test_nothing_is_readable_after_an_erasure(spark, scratch, sf0001):
    t, root = Tables(spark, sf0001), f"{scratch}/erasure-{uuid.uuid4().hex}"
    assert erasure_audit(t.accounts, t.personal_records).count() > 0
    held = {"personal_records": (t.personal_records, "account_id", ["name", "email", "phone", "address"])}
    # a key made up for the test
    gdpr_erasure(t.accounts, held, root, "key", "2025-01-01 00:00:00", again=True)
    left = erasure_audit(read_published(spark, root, "accounts"), read_published(spark, root, "personal_records"))
    assert left.count() == 0
