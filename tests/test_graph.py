"""Graph analytics against brute-force computations on built graphs."""

import datetime as dt
import random
import string
from decimal import Decimal
from pathlib import Path

import numpy as np

from ledgerwatch.operators import graph
from ledgerwatch.schemas import MALICIOUS_ACCOUNTS, TRANSFER_EVENTS
from tests.helpers import utc

# Accounts and addresses below are made up for the tests.
BASE = utc(2023, 3, 1)


def tx(n, src, dst, ts, amount="10.00", ip=None):
    return (src, n, dst, ts, Decimal(amount), "TRANSFER", "COMPLETED", "", "", "USD", None, ip, None,
            "2023", "03", "01", "00")


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    links = [("ip", f"i{rnd.randrange(30)}", f"a{rnd.randrange(60)}") for _ in range(70)]
    links += [("ip", "gateway", f"a{i}") for i in range(40)]  # shared by more than max_share
    df = spark.createDataFrame(links, "kind string, identifier string, account string").distinct()
    got = {r["account"]: (r["component_id"], r["component_size"]) for r in graph.identity_components(df, max_share=10).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_id = {}
    for _, ident, acct in set(links):
        by_id.setdefault(ident, set()).add(acct)
        find(acct)
    for ident, accts in by_id.items():
        if len(accts) <= 10:
            accts = sorted(accts)
            for a in accts[1:]:
                ra, rb = find(accts[0]), find(a)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in parent:
        comps.setdefault(find(a), set()).add(a)
    want = {a: (min(c), len(c)) for c in comps.values() for a in c}
    assert got == want


def test_laundering_chains_match_brute_force(spark):
    h = dt.timedelta(hours=1)
    rows = [
        tx(1, "A", "B", BASE, "50.00"),
        tx(2, "B", "C", BASE + 2 * h, "50.00"),
        tx(3, "C", "D", BASE + 3 * h, "50.00"),
        tx(4, "D", "E", BASE + 4 * h, "50.00"),
        tx(5, "D", "F", BASE + 30 * h, "50.00"),  # more than a day after 3
        tx(6, "X", "C", BASE + 2 * h, "50.00"),
        tx(7, "C", "G", BASE + 2 * h, "50.00"),   # same instant as 6: does not follow it
        tx(8, "B", "C", BASE + 2 * h, "51.00"),
    ]
    got = {r["number_of_transfer"]: (r["chain_length"], r["first_account"]) for r in
           graph.laundering_chains(spark.createDataFrame(rows, TRANSFER_EVENTS)).collect()}
    assert got == {3: (3, "A"), 4: (4, "A")}


def test_rounds_of_chains_keep_only_transfers_that_follow_another(spark, out_dir):
    h, length = dt.timedelta(hours=1), 10_000
    # Random letters, which compression hardly shortens.
    rnd = random.Random(5)
    names = ["".join(rnd.choices(string.ascii_letters + string.digits, k=length)) for _ in range(40)]
    rows = [tx(i, names[i], names[i + 1], BASE + i * h, "5.00") for i in range(3)]
    rows += [tx(i, names[i], names[i + 1], BASE + i * h, "7.00") for i in range(4, 39, 2)]
    spark.sparkContext.setCheckpointDir(out_dir)
    got = graph.laundering_chains(spark.createDataFrame(rows, TRANSFER_EVENTS)).collect()
    assert [(r["number_of_transfer"], r["chain_length"], r["first_account"]) for r in got] == [(2, 3, names[0])]
    kept = sum(f.stat().st_size for f in Path(out_dir).rglob("part-*"))
    # Two transfers end chains of two, one ends a chain of three; each is kept with three names.
    assert kept < 1.5 * length * 3 * (2 + 1)


def test_two_hop_exposure_matches_bfs(spark):
    rows = [tx(1, "S", "A", BASE, ip="9.9.9.9"), tx(2, "A", "B", BASE), tx(3, "B", "C", BASE),
            tx(4, "Q", "S", BASE), tx(5, "T", "S", BASE, ip="9.9.9.9"), tx(6, "A", "A", BASE)]
    bl = spark.createDataFrame([("9.9.9.9", "S", None, None, None)], MALICIOUS_ACCOUNTS)
    got = {r["account"]: (r["hops"], r["n_seed_neighbours"]) for r in
           graph.blocked_exposure_two_hop(spark.createDataFrame(rows, TRANSFER_EVENTS), bl).collect()}
    assert got == {"S": (0, 1), "T": (0, 1), "A": (1, 1), "Q": (1, 1), "B": (2, 0)}


def test_risk_propagation_matches_power_iteration(spark):
    rnd = random.Random(2)
    names = [f"n{i}" for i in range(12)]
    rows = [tx(i, rnd.choice(names), rnd.choice(names), BASE) for i in range(40)]
    bl = spark.createDataFrame([("1.1.1.1", "n1", None, None, None), ("1.1.1.2", "n2", None, None, None)],
                               MALICIOUS_ACCOUNTS)
    got = {r["account"]: r["score"] for r in
           graph.risk_propagation_rank(spark.createDataFrame(rows, TRANSFER_EVENTS), bl).collect()}
    edges = [(r[0], r[2]) for r in rows if r[0] != r[2]]
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for u, v in edges:
        w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    r = np.array([1.0 if n in ("n1", "n2") and n in idx else 0.0 for n in nodes])
    r = r / r.sum()
    s = r.copy()
    for _ in range(2000):
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        d = s[out == 0].sum()
        s = 0.15 * r + 0.85 * (s @ p) + 0.85 * d * r
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n in nodes:
        if s[idx[n]] >= 1e-9:
            assert abs(got[n] - s[idx[n]]) <= 1e-3 * s[idx[n]], n


def test_rounds_of_risk_propagation_keep_no_account_names(spark, out_dir):
    rnd, length = random.Random(3), 10_000
    # Random letters, which compression hardly shortens.
    names = ["".join(rnd.choices(string.ascii_letters + string.digits, k=length)) for _ in range(12)]
    rows = [tx(i, names[i % 12], names[(i * 5 + 1 + i // 12) % 12], BASE) for i in range(40)]
    bl = spark.createDataFrame([("1.1.1.1", names[1], None, None, None)], MALICIOUS_ACCOUNTS)
    spark.sparkContext.setCheckpointDir(out_dir)
    graph.risk_propagation_rank(spark.createDataFrame(rows, TRANSFER_EVENTS), bl, tolerance=1e-4)
    kept = sum(f.stat().st_size for f in Path(out_dir).rglob("part-*"))
    edges = {(r[0], r[2]) for r in rows if r[0] != r[2]}
    # The names stand once in the edges and once in the list of accounts.
    assert kept < 1.5 * length * (2 * len(edges) + len(names))


def test_vertex_degrees(spark):
    edges = spark.createDataFrame(
        [("a", "b", BASE, "ACCOUNT", "ACCOUNT", "TRANSFER"), ("a", "c", BASE + dt.timedelta(1), "ACCOUNT", "ACCOUNT", "TRANSFER"),
         (None, "c", BASE, "ACCOUNT", "ACCOUNT", "TRANSFER")],
        "src string, dst string, timestamp timestamp, src_type string, dst_type string, edge_type string",
    )
    got = {(r["vertex_type"], r["vertex_id"]): (r["out_degree"], r["in_degree"]) for r in graph.vertex_table([edges]).collect()}
    assert got == {("ACCOUNT", "a"): (2, 0), ("ACCOUNT", "b"): (0, 1), ("ACCOUNT", "c"): (0, 2)}


def test_laundering_chains_random_match_brute_force(spark):
    rnd = random.Random(9)
    accts = ["A", "B", "C", "D", "E"]
    rows, t = [], BASE
    for i in range(120):
        t = t + dt.timedelta(hours=rnd.choice([0, 1, 2, 6, 23, 24, 25]))
        rows.append(tx(i, rnd.choice(accts), rnd.choice(accts), t, rnd.choice(["10.00", "20.00"])))
    v = [(r[1], r[0], r[2], r[3], r[4]) for r in rows]  # number, src, dst, ts, amount
    length = {}
    for n, s, d, ts, a in sorted(v, key=lambda x: x[3]):
        preds = [length[p[0]] for p in v if p[2] == s and p[4] == a and p[3] < ts <= p[3] + dt.timedelta(days=1)]
        length[n] = 1 + max(preds, default=0)
    want = {n: k for n, k in length.items() if k >= 3}
    got = {r["number_of_transfer"]: r["chain_length"] for r in
           graph.laundering_chains(spark.createDataFrame(rows, TRANSFER_EVENTS)).collect()}
    assert got == want
