"""Repair the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system message followed by pairs of user
and assistant messages. Each message is one symbol that tells its role and fault. What the
edits of a stretch of symbols cost, from each point of the pattern to each other, is a
small min-plus matrix, and matrices of neighbouring stretches multiply.

Most conversations run alike, so Re-Pair, counted by Spark over all of them, names the
pairs of symbols that occur most. Each name's matrix is multiplied once and then serves
every conversation. Beside a cost it holds a rope, the edits that reach it, made of the
ropes of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.stored import stored

#: Costs of edits, and of leaving a truncated message in.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: A message's symbol is its role's initial, a capital if it is truncated; ``OTHER`` is any
#: other role, ``FAULTY`` a blank or duplicate message, which must go.
OTHER, FAULTY = "o", "x"
#: Points of the pattern: before everything, after a system, a user, an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
ENDS = (START, ASSISTANT)
#: Pairs are named in this many passes over the sequences; what stays unnamed is multiplied as it is.
PASSES = 8
FIRST_NAME = 0xE000
ROLES = {"u": "user", "a": "assistant"}

Rope = str | tuple
#: For a pair of points: the least cost between them and the edits that reach it.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    """The edits of a rope in order."""
    pending = [rope]
    while pending:
        part = pending.pop()
        if isinstance(part, str):
            yield from part
        else:
            pending += [part[1], part[0]]


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper of two ways; of equal ones that whose edits come first in ASCII order."""
    if a is None or b is None or a[0] != b[0]:
        return min((x for x in (a, b) if x is not None), key=lambda x: x[0], default=None)
    for x, y in zip_longest(letters(a[1]), letters(b[1]), fillvalue=""):
        if x != y:
            return a if x < y else b
    return a


def add(ways: Matrix, between: tuple[int, int], way: tuple[int, Rope]) -> None:
    ways[between] = better(ways.get(between), way)


def multiply(first: Matrix, second: Matrix) -> Matrix:
    """Ways through one stretch and then the next."""
    out: Matrix = {}
    for (start, mid), (cost, rope) in first.items():
        for (begin, end), (more, rest) in second.items():
            if mid == begin:
                joined = (rope, rest) if rope and rest else rope or rest
                add(out, (start, end), (cost + more, joined))
    return out


def insertions() -> Matrix:
    """Ways to insert messages, or none; more than two in a row never help."""
    one: Matrix = {(p, p): (0, "") for p in range(4)}
    for role in ROLES:
        for step in STEPS[role]:
            add(one, step, (INSERT, "I"))
    return multiply(one, one)


def symbol_matrix(symbol: str) -> Matrix:
    """Ways to edit one message, with insertions before it."""
    ways: Matrix = {(p, p): (DELETE, "D") for p in range(4)}
    if symbol != FAULTY:
        extra = TRUNCATED if symbol.isupper() else 0
        for step in STEPS.get(symbol.lower(), []):
            add(ways, step, (KEEP + extra, "K"))
        for role in ROLES:
            for step in STEPS[role]:
                add(ways, step, (REROLE + extra, "R"))
    return multiply(insertions(), ways)


def learn_names(sequences: DataFrame) -> dict[str, str]:
    """Names for frequent pairs of neighbouring symbols, by Re-Pair over all of ``sequence``.

    Each pass counts the pairs that are left and names the most frequent ones that share
    no symbol; later names may stand for pairs of earlier ones. Only counts of pairs reach
    the driver, and they are as few as there are symbols and names.
    """
    alike = stored(sequences.groupBy("sequence").agg(F.count("*").alias("n")))
    names: dict[str, str] = {}
    for _ in range(PASSES):
        left = reduce(lambda s, pair: F.replace(s, F.lit(pair), F.lit(names[pair])), names, F.col("sequence"))
        pairs = alike.select(F.explode(F.regexp_extract_all(left, F.lit("(?=(..))"), F.lit(1))).alias("pair"), "n")
        counts = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").collect()
        taken: set[str] = set()
        for row in sorted(counts, key=lambda r: (-r["n"], r["pair"])):
            if not taken & set(row["pair"]):
                names[row["pair"]] = chr(FIRST_NAME + len(names))
                taken |= set(row["pair"])
        if not taken:
            break
    return names


def repairs(names: dict[str, str]):
    """A function from sequences to their least cost, its edits and the messages that result:
    the place of each in the sequence (-1 if inserted) and its new role, if it gets one."""
    matrices = {s: symbol_matrix(s) for s in [*"suaSUA", OTHER, OTHER.upper(), FAULTY]}
    for pair, name in names.items():
        matrices[name] = multiply(matrices[pair[0]], matrices[pair[1]])
    last: Matrix = {}
    for (p, q), way in insertions().items():
        if q in ENDS:
            add(last, (p, 0), way)

    def repair(sequence: str) -> tuple[int, str, list[tuple[int, str | None]]]:
        short = reduce(lambda s, pair: s.replace(pair, names[pair]), names, sequence)
        # From the end, so that ways differ early and are quickly compared.
        cost, rope = reduce(lambda rest, symbol: multiply(matrices[symbol], rest), reversed(short), last)[START, 0]
        audit, messages, at, role = "".join(letters(rope)), [], 0, ""
        for edit in audit:
            if edit != "D":
                role = sequence[at].lower() if edit == "K" else "a" if role == "u" else "u"
                messages.append((-1 if edit == "I" else at, None if edit == "K" else ROLES[role]))
            at += edit != "I"
        return cost, audit, messages

    @F.pandas_udf("cost long, audit string, messages array<struct<place: int, role: string>>")
    def solve(sequences: pd.Series) -> pd.DataFrame:
        solved = {s: repair(s) for s in sequences.unique()}
        return pd.DataFrame([solved[s] for s in sequences], columns=["cost", "audit", "messages"])

    return solve


def judged_messages(messages: DataFrame) -> DataFrame:
    """Each message with its ``fault``, the first that applies: ``blank``, ``duplicate``
    (role and text occurred earlier in the conversation) or ``truncated``."""
    given = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(again, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return given.withColumn("fault", fault)


def _count(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``):

    * ``gaps``: whole turns missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: messages by fault; ``illegal``: neighbours
      whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest repair and its edits in order, K(eep), R(erole),
      D(elete) and I(nsert); of equally cheap ones the first in ASCII order;
    * ``repaired``: its messages, each with ``role`` and ``text``, an inserted one empty.

    Messages follow ``turn``, nulls first, then role and text; repeated rows are
    duplicates. A null role or text is one space. Roles count by their first letter, and
    one that is not s, u or a fits nowhere. Messages with a null ``conv_id`` form one
    conversation; other columns are ignored. A conversation's repair is one value, so its
    messages meet in one task.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    symbol = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNull(), known).otherwise(FAULTY)
    message = F.struct("turn", "role", "text", symbol.alias("symbol"), known.alias("initial"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gathered = stored(
        judged_messages(messages)
        .groupBy("conv_id")
        .agg(
            F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
            *[_count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.sort_array(F.collect_list(message)).alias("given"),
        )
        .withColumn("sequence", F.array_join("given.symbol", ""))
    )
    solve = repairs(learn_names(gathered.select("sequence")))
    legal = F.size(F.regexp_extract_all(F.array_join("given.initial", ""), F.lit("(?=(su|ua|au))"), F.lit(1)))
    solved = gathered.withColumn("illegal", (F.size("given") - 1 - legal).cast("long")).withColumn("repair", solve("sequence"))

    def repaired(given: Column, m: Column) -> Column:
        old = F.get(given, m["place"])
        return F.struct(F.coalesce(m["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return solved.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
        F.transform("repair.messages", lambda m: repaired(F.col("given"), m)).alias("repaired"),
    )


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every ``conv_id`` of ``conversations``, with a digest of its messages
    (``role:text`` in lines). One without messages needs no repair."""
    lines = F.array_join(F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    found = repair_conversations(messages).withColumn("found_id", F.col("conv_id")).drop("conv_id")
    every = conversations.select("conv_id").distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(found, every["conv_id"].eqNullSafe(found["found_id"]), "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(lines, F.lit("")), 256).alias("repaired_sha256"),
    )
