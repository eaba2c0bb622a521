"""Hard negatives, personal data and conversation repair against plain Python versions.

All vectors, addresses, numbers and chat turns are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from ledgerwatch.llm import conversations, hard_negatives, personal_data
from ledgerwatch.session import enable_checkpoints

VECTORS = "vec_id long, embedding array<float>, label int, query string, leaf int"


def vectors(n, size=6):
    rnd = np.random.default_rng(n)
    rows = [(i, rnd.normal(size=size).round(2).tolist(), i % 3) for i in range(n)]
    # A third of the rows are equal, some are zero, and others take no part.
    rows += [(n + i, [0.5] * size, i % 2) for i in range(n // 2)] + [(2 * n, [0.0] * size, 0), (2 * n + 1, None, 1)]
    rows += [(2 * n + 2, [float("nan")] * size, 1), (2 * n + 3, [None] * size, 1), (2 * n + 4, [1.0] * size, None), rows[0]]
    return [(*r, "q", 1) for r in rows]


@pytest.mark.parametrize("leaf_rows", [12, 4096])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, leaf_rows):
    enable_checkpoints(spark)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", leaf_rows)
    rows = vectors(120)
    given = spark.createDataFrame(rows, VECTORS)
    ok = {r[0]: (r[2], np.floor(np.array(r[1], np.float32).astype(float) * 256)) for r in rows if r[2] is not None and r[1] and r[1][0] is not None and r[1][0] == r[1][0]}
    want = set()
    for a in (i for i in ok if i % 10 == 0):
        score = {i: int(ok[i][1] @ ok[a][1]) for i in ok if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if ok[i][0] == ok[a][0]][:5]:
            fits = [n for n in order if ok[n][0] != ok[a][0] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            want |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(fits[:10], 1)}
    got = hard_negatives.mine_hard_negatives(given, given.where("vec_id % 10 = 0")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_tree_leaves_out_siblings_that_a_ring_misses(spark, monkeypatch):
    enable_checkpoints(spark)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    rnd = np.random.default_rng(0)
    points = np.concatenate([rnd.normal(size=(50, 3)) + center for center in 100 * np.eye(3)])
    tree = hard_negatives.plant(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>"))
    leaf, scores = tree.leaf_of(points), points @ points[0]
    reached = tree.reached(points[0], np.array([9000.0]), np.array([np.inf]))
    assert set(leaf[scores >= 9000]) <= set(reached) and len(reached) < tree.leaves / 2


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text):
    for kind, pattern in STRICT.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or (kind == "ip" and max(map(int, m[0].split("."))) <= 255) or (
                kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)) or (kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, m.start(), m.end(), m[0]


def test_personal_data_keeps_every_strict_span(spark):
    texts = [
        None, "", "a@b.c_d@e.f a@b.c.@d.e x@y @z.de a@@b.c", "1.2.3.4.5.6.7.8 300.1.2.3.4 001.002.003.0255 0.0.0.0",
        "4111 1111 1111 1111 4111-1111-1111-1111  4111111111111112 " + "4 " * 40, "+1 (825) 555-4756 +49.30.123456789012345 +1--2 +12345678",
        "￿ a@b.com é𝄞 1.2.3.4 ￿ x@y.org", "1 " * 50_000, "a@b" + ".c" * 20_000, "a" * 100_000, "x@y.com " * 2_000, "+1" + "-" * 50_000,
    ]
    docs = spark.createDataFrame([(i, t, "s") for i, t in [*enumerate(texts), (1, ""), (None, texts[2])]], "doc_id long, text string, spans string")
    got = personal_data.find_personal_data(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        text = texts[2 if row["doc_id"] is None else row["doc_id"]]
        assert [tuple(s)[:4] for s in row["spans"] if s["sure"]] == list(strict_spans(text))


def test_personal_data_in_other_forms_is_added_by_agreement(spark):
    sure = [(i, f"please call +1 825 555 {4000 + i} or mail joe{i}@mail.com now") for i in range(60)]
    wide = [(100 + i, f"my phone 825-555-{4000 + i} is new, mail ann{i}(at)mail.com") for i in range(30)]
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(sure + wide, "doc_id long, text string")).collect()}
    assert [s["found"] for s in got[103] if s["kind"] == "phone"] == ["825-555-4003"]
    assert all(not s["sure"] for s in got[103])


def test_votes_show_which_labeler_is_reliable():
    # The first two labelers agree with each other; the third votes at random.
    chance = personal_data.weigh_votes([("yyy", 40), ("yyn", 40), ("nny", 40), ("nnn", 40), ("yny", 2), ("nyn", 2)])
    assert min(chance["yyy"], chance["yyn"]) > 0.9 and max(chance["nny"], chance["nnn"]) < 0.1


def cheapest(messages):
    """Every way to edit up to two messages, with up to two insertions in each place."""
    inserted = [[("I", r, "") for r in rs] for n in range(3) for rs in itertools.product(("user", "assistant"), repeat=n)]
    options, seen = [inserted], set()
    for role, text in messages:
        words = text.strip(" \t\n\x0b\x0c\r")
        cut = 0 if words[-1:] in ".!?" else 5
        ways = [[("D", None, None)]]
        if words and (role, text) not in seen:
            ways += [[("K" + "t" * cut, role, text)], *[[("R" + "t" * cut, r, text)] for r in ("user", "assistant")]]
        seen.add((role, text))
        options += [ways, inserted]
    best = None
    for choice in itertools.product(*options):
        edits = [e for part in choice for e in part]
        left = [(r, t) for _, r, t in edits if r is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in left)):
            cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[e[0]] + len(e) - 1 for e, _, _ in edits)
            best = min(best or (99,), (cost, "".join(e[0] for e, _, _ in edits), left))
    return best


def test_repairs_equal_trying_everything(spark):
    enable_checkpoints(spark)
    rnd, rows = random.Random(3), {}
    for i in range(60):
        texts = ["Yes.", "No?", " ", "cut", "Well!\n"]
        rows[i] = [(rnd.choice(["user", "assistant", "system", "tool"]), rnd.choice(texts)) for _ in range(rnd.randrange(1, 3))]
    given = [(i, t, r, x, "a", 0) for i, c in rows.items() for t, (r, x) in enumerate(c)]
    rnd.shuffle(given)
    got = conversations.repair_conversations(spark.createDataFrame(given, "conv_id long, turn long, role string, text string, audit string, cost int"))
    for r in got.collect():
        assert (r["cost"], r["audit"], [tuple(m) for m in r["repaired"]]) == cheapest(rows[r["conv_id"]])


def test_repair_reports_faults_of_odd_conversations(spark):
    chat = [("user", "Hi."), ("assistant", "Hello.")] * 2000
    rows = [(1, i, r, f"{i} {t}") for i, (r, t) in enumerate(chat)]
    rows += [(2, None, None, None), (2, 7, "user", "A."), (2, 3, "user", "A."), (2, 3, "user", "A."), (None, 0, "user", "cut")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1,), (2,), (3,), (None,), (2,)], "conv_id long")
    got = {r["conv_id"]: r for r in conversations.repair_report(messages, every).collect()}
    assert got[1]["cost"] == 0 and got[1]["audit"] == "K" * 4000
    assert tuple(got[2])[1:8] == (3, 1, 2, 0, 3, 8, "DDDD")
    assert (got[3]["cost"], got[3]["audit"], got[None]["audit"]) == (0, "", "D")


def test_empty_tables_have_no_results(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
