"""Masking per reader at read time, and who may read what."""

from __future__ import annotations

from sluice.plans import governance
from sluice.queries import governance as q


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").option("path", f"{folder}/{name}").saveAsTable(name)


def test_masked_view_follows_the_reading_user_in_every_session(spark, tmp_dir):
    # Made-up personal data for the test.
    people = [("A1", "Ann", "1 Road", "81234567"), ("A2", "Bo", "2 Road", "12"), ("A3", "Cy", "3 Road", None)]
    _table(spark, tmp_dir, "pii_for_test", people, "account_id string, customer_name string, address string, contact_number string")
    user = spark.sql("SELECT current_user()").collect()[0][0]
    grants = spark.createDataFrame([("pii_data_reader", "pii_customer"), ("staff", "fct_spend")], "group_name string, table_name string")
    for member, expected in ((False, ["XXXX4567", "XXXX12", None]), (True, ["81234567", "12", None])):
        names = [(user if member else "someone_else", "pii_data_reader"), (user, "PII_Data_Reader"), (user, "staff")]
        _table(spark, f"{tmp_dir}/{member}", "groups_for_test", names, "user string, group_name string")
        access = governance.apply_governance(spark, "groups_for_test", grants, "pii_for_test", "pii_view_for_test")
        later = spark.newSession().table("pii_view_for_test").orderBy("account_id")
        assert [r.contact_number for r in later.collect()] == expected
        assert {r.user for r in access.where("contact_clear").collect()} == ({user} if member else {"someone_else"})
    stored = [r.contact_number for r in spark.table("pii_for_test").orderBy("account_id").collect()]
    assert stored == ["81234567", "12", None]


def test_access_review_matches_the_memberships(spark, odd):
    groups = {}
    for r in spark.read.parquet(f"{odd}/reader_groups.parquet").collect():
        groups.setdefault(r.user, set()).add(r.group_name)
    for policy in (q.READERS, {"data_analysts": ["pii_customer", "dim_vendor"]}):
        expected = {}
        for user, own in groups.items():
            for group in own & set(policy):
                for table in policy[group]:
                    expected.setdefault((user, table), set()).add(group)
        rows = q.access_review(spark, odd, policy).collect()
        assert {(r.user, r.table_name): r.via_groups for r in rows} == {k: sorted(v) for k, v in expected.items()}
        assert len(rows) == len(expected)
        for r in rows:
            assert r.contact_clear == ("pii_data_reader" in groups[r.user] if r.table_name == "pii_customer" else None)


def test_governance_applies_the_mask(spark, sf0001):
    spark.range(3).write.mode("overwrite").saveAsTable("reader_groups")
    assert q.governance_apply(spark, sf0001).count() > 0
    assert spark.table("reader_groups").columns == ["id"]  # a table of the caller's own
    masked = spark.table("governed.pii_customer_masked").where("contact_number is not null")
    assert masked.count() > 0 and masked.where("contact_number not like 'XXXX%'").count() == 0
