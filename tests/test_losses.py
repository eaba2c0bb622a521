"""Events without a lookup row. All accounts and phone numbers are made up."""

from ledgerwatch.plans import reports, risk
from tests.helpers import utc, write_tables

HOUR = {"year": "2023", "month": "05", "day": "1", "hour": "8"}


def test_unmatched_events_are_kept_with_the_key_they_seem_to_mean(spark, out_dir):
    given = ["555-123-4567", "+1 (555) 123-4567", "555-000-0000", "n/a", None, "555-123-4567"]
    rows = [{"phone_number": p, "timestamp": utc(2023, 5, 1), **HOUR} for p in given]
    rows.append({"phone_number": "1", **HOUR, "hour": "24"})
    tables = write_tables(spark, {"phone_events": rows, "phone_info": [{"phone": "555-123-4567"}, {"phone": "555-123-4567"}, {"phone": "-"}]})
    got = {r["edge_kind"]: tuple(r)[1:] for r in reports.enrichment_loss_report(spark, tables, out_dir=out_dir).collect()}
    assert got["phone"] == (6, 1, 2, 1, 2) and got["card"] == (0, 0, 0, 0, 0) and len(got) == 5
    kept = spark.read.parquet(f"{out_dir}/phone").select("phone_number", "reason", "lookup_key").collect()
    assert {tuple(r) for r in kept} == {
        ("+1 (555) 123-4567", "savable", "555-123-4567"), ("555-000-0000", "lost", None), ("n/a", "lost", None), (None, "no_key", None),
    }


def test_detection_rates_of_no_transfers_are_unknown(spark):
    got = risk.detection_rate_report(spark, write_tables(spark, {})).collect()
    assert len(got) == 8 and {r["meets_goal"] for r in got} == {None}
