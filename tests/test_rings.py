"""The ring report against plain Python over the sample tables."""

from collections import defaultdict

import pytest

from ledgerwatch.plans import alerts
from ledgerwatch.sources.tables import Tables


@pytest.mark.parametrize("folder, max_share", [("odd", 100), ("sf0.001", 5)])
def test_rings_equal_a_plain_search(spark, data_root, folder, max_share):
    tables = f"{data_root}/{folder}"
    got = {r["ring_id"]: tuple(r)[1:] for r in alerts.fraud_ring_report(spark, tables, max_share).collect()}
    t = Tables(spark, tables)
    owners = defaultdict(set)
    for account, kind, identifier in alerts._identifier_links(t).collect():
        owners[kind, identifier].add(account)
    ring = {}
    for accounts in owners.values():
        if len(accounts) <= max_share:
            merged = set().union(*[ring.get(a, {a}) for a in accounts])
            ring.update(dict.fromkeys(merged, merged))
    ring = {a: members for a, members in ring.items() if len(members) > 1}
    blocked = {r[0] for r in t.malicious_accounts.select("account_number").collect()}
    moved = defaultdict(lambda: [set(), 0])
    columns = ["number_of_transfer", "source_account", "destination_account", "transaction_amount"]
    for number, source, destination, amount in {tuple(r) for r in t.transfer_events.select(*columns).collect()}:
        if source is None or destination is None or source == destination:
            continue
        of_source, of_destination = (min(ring[a]) if a in ring else None for a in (source, destination))
        inside = of_source is not None and of_source == of_destination
        for name, side in [(of_source, "inside")] if inside else [(of_source, "sent"), (of_destination, "received")]:
            moved[name, side][0].add(number)
            moved[name, side][1] += amount or 0
    want = {}
    for members in ring.values():
        name = min(members)
        flows = [moved[name, side] for side in ("inside", "sent", "received")]
        want[name] = (len(members), len(members & blocked), *[x for numbers, amount in flows for x in (len(numbers), amount)])
    assert got == want and got
