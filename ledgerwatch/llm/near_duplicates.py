"""Exact near-duplicate groups: a Jaccard join on word n-grams.

Two texts are linked if their sets of n-grams share at least ``percent`` of
their union. Such sets also share some of their first n-grams under any common
order, which is used twice before anything is compared:

1. by hash: the first part of each set must overlap in several n-grams;
2. by rarity: of those, one of the rarest in each set must be the same.

A set whose rarest n-grams occur nowhere else is done; ordinary texts end here.
The rest is compared exactly, by how each set differs from a common centre.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.passages import mix
from ledgerwatch.llm.stored import RefFilter, columns_of, row_ref, stored, temporary
from ledgerwatch.llm.text import list_array, text_slices, utf8, word_hashes
from ledgerwatch.operators.graph import connected_components
from ledgerwatch.session import enable_checkpoints

#: Percent of a set that its first part must share with a partner's, beyond one n-gram.
SLACK = 15
#: So many sets that meet in one difference from their centre are compared with each other.
FEW = 64
#: Numbers of 64 bits that sketch the differences of a set, one bit for each.
SKETCH = [f"bits{i}" for i in range(4)]
_ODD = np.uint64(0x9E3779B97F4A7C15)

Store = Callable[[DataFrame], DataFrame]


def ngram_sets(texts: list[bytes], words_each: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit fingerprints. Words are
    what stands between ASCII white space, A to Z in lower case; a text of fewer
    words than an n-gram is one n-gram, one without words has none."""
    split = [t.lower().split() for t in texts]
    words, end, sets = mix(word_hashes([w for x in split for w in x])), 0, []
    for length in map(len, split):
        own, end = words[end : end + length], end + length
        n = min(words_each, length)
        grams = np.full(length - n + 1 if n else 0, n, np.uint64)
        for k in range(n):
            grams = grams * _ODD + own[k : k + len(grams)]
        sets.append(np.unique(mix(grams)))
    return sets


def _number(grams: np.ndarray) -> int:
    """A number for the whole set."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def first_part(size: int, percent: int) -> tuple[int, int]:
    """For a set of ``size``: how many of its first n-grams under one order overlap
    with a partner's, and how many of these, rarest first, must then hold a common one."""
    common = -(-size * percent // 100)
    part = min(size, size - common + size * SLACK // 100 + 1)
    return part, part - common * SLACK // 100


def _describe(words_each: int, percent: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ngram_sets(utf8(batch.column("text")), words_each)
            parts = [first_part(len(s), percent) if len(s) else (0, 0) for s in sets]
            grams = np.concatenate([s[:n] for s, (n, _) in zip(sets, parts, strict=True)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("ref"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_number(s) for s in sets], pa.int64()),
                    pa.array([k for _, k in parts], pa.int32()),
                    list_array(pa.array(grams), [n for n, _ in parts]),
                ],
                ["doc_id", "ref", "n_shingles", "set_id", "needed", "part"],
            )

    return describe


def _full_sets(words_each: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = ngram_sets(utf8(batch.column("text")), words_each)
            grams = list_array(pa.array(np.concatenate(sets).view(np.int64)), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), grams], ["set_id", "grams"])

    return read


def candidate_grams(sets: DataFrame, store: Store) -> DataFrame:
    """The n-grams (``gram``) under which each set (``set_id``) may meet a partner, and
    the ``centre`` of all sets that meet there: the one with most of its n-grams in
    other texts too, as the original of many edited copies has."""
    grams = sets.where("n_shingles > 0").select("set_id", F.explode("part").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    common = (
        grams.join(counts, "gram")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_set(F.struct("texts", "gram"))).alias("common"))
    )
    # N-grams seen once come first by rarity; what is left of the needed ones is shared.
    sizes = sets.groupBy("set_id").agg(F.first("needed").alias("needed"), F.first(F.size("part")).alias("size"))
    left = F.col("needed") - (F.col("size") - F.size("common"))
    kept = common.join(sizes, "set_id").where(left > 0)
    typical = (F.size("common") / F.col("size")).alias("typical")
    one = F.explode(F.slice("common", F.lit(1), left)).alias("one")
    rare = store(kept.select("set_id", typical, one).select("set_id", "typical", "one.gram"))
    met = rare.groupBy("gram").agg(
        F.max(F.struct("typical", "set_id"))["set_id"].alias("centre"), F.count("*").alias("sets")
    )
    return store(rare.join(met.where("sets > 1").drop("sets"), "gram").drop("typical"))


def sketch(gram: str) -> list[Column]:
    """Aggregates that set, for each ``gram`` of a group, one bit of ``SKETCH``."""
    place = F.pmod(F.xxhash64(gram), F.lit(64 * len(SKETCH))).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    return [
        F.bit_or(F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(name)
        for i, name in enumerate(SKETCH)
    ]


def most_common(x: str, y: str) -> Column:
    """The most of its ``n`` differences that set ``x`` can have in common with ``y``:
    a bit that only ``x`` has set stands for at least one that ``y`` lacks."""
    lacking = [F.bit_count(F.col(f"{x}.{b}").bitwiseAND(F.bitwise_not(F.col(f"{y}.{b}")))) for b in SKETCH]
    return F.col(f"{x}.n") - reduce(Column.__add__, lacking)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Both sets of each pair ``a, b``, as ``a_grams`` and ``b_grams``."""
    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("a_grams")), "a")
    return left.join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("b_grams")), "b")


def common_centres(met: DataFrame, store: Store) -> DataFrame:
    """``met`` with one centre for as many groups of a ``scope`` as possible: the one that
    most of a group's sets would choose, each by most of its n-grams. Sets with one centre
    then have a ``scope`` of their own."""
    votes = met.groupBy("scope", "set_id", "centre").agg(F.count("*").alias("votes"))
    choice = votes.groupBy("scope", "set_id").agg(F.max(F.struct("votes", "centre"))["centre"].alias("choice"))
    counted = met.drop("centre").join(choice, ["scope", "set_id"]).groupBy("gram", "choice").agg(F.count("*").alias("sets"))
    best = counted.groupBy("gram").agg(F.max(F.struct("sets", "choice"))["choice"].alias("centre"))
    return store(met.drop("centre").join(best, "gram").withColumn("scope", F.xxhash64("scope", "centre")))


def similar_pairs(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets that meet in an n-gram of ``met``, enough of
    them that every two similar sets are connected.

    Sets are not compared with each other but with the centre of their group. Let
    ``apart`` be the number of n-grams in which a set differs from the centre. Two
    sets are similar if they differ in at most ``(100 - percent) / (100 + percent)`` of
    their sizes' sum, so with ``excess = (100 + percent) * apart - (100 - percent) * size``:

    * sets whose excesses add up to 0 or less are similar. It is enough to link each
      with the hub, the set of least excess, which then stands for it in other links;
    * any others are similar only if at least ``(excess + excess) / 2 (100 + percent)``
      of their differences from the centre are the same. They meet in these, rarest
      first. Where few meet they are compared with each other, at first by sketches
      that show most pairs to have too few in common; where many do, as copies of
      another version of the centre, they get a centre of their own.

    That is repeated while it at least halves what is left; sets that no centre
    brings together are then compared with each other after all. Sets that are done
    are not read again.
    """
    met, links, left, most = met.withColumn("scope", F.lit(0).cast("long")), [], None, FEW
    with temporary(sets.sparkSession) as keep:
        while left != 0:
            with temporary(sets.sparkSession) as store:
                found, met, sets = _around_centres(met, sets, percent, most, store, keep)
                links.append(stored(found))
            before, left = left, met.count()
            most = FEW if before is None or 2 * left <= before else 1 << 62
    return reduce(DataFrame.unionByName, links)


def _partners(measured: DataFrame, scale: int, kept: int) -> DataFrame:
    """The sets of ``measured`` that may be similar to another of their scope, with the least
    number of differences from the centre that it must share: ``enough``, and ``enough_out``
    with a set that is ``out``. A set without the hub may meet any other, one with it only
    those without.

    Two sets cannot share more differences than either has. So the partner of a set has a
    ``reach`` of at least its ``excess``; a few steps of reach tell the least excess of those.
    """
    reach = scale * F.col("apart") + kept * F.col("size")
    steps = (
        measured.groupBy("scope", F.floor(4 * F.log2(reach)).alias("step"))
        .agg(F.max(reach).alias("reach"), F.min("excess").alias("any"), F.min(F.when(F.col("out"), F.col("excess"))).alias("out"))
        .groupBy("scope").agg(F.collect_list(F.struct("reach", "any", "out")).alias("steps"))
    )

    def enough(which: str) -> Column:
        within = F.filter("steps", lambda step: step["reach"] >= F.col("excess"))
        least = F.array_min(F.transform(within, lambda step: step[which]))
        needed = F.ceil((F.col("excess") + least) / (2 * scale))
        return F.when(needed > 1, needed).when(least.isNotNull(), 1)

    return (
        measured.join(steps, "scope")
        .withColumn("enough_out", enough("out"))
        .withColumn("enough", F.when(F.col("out"), enough("any")).otherwise(F.col("enough_out")))
        .drop("steps").where("enough is not null")
    )


def _hopeful(lists: DataFrame) -> DataFrame:
    """The sets (``a``, ``scope``) that may have ``enough`` of their differences ``grams`` in
    common with another. Without ``enough - tested`` of them, whichever these are, ``tested``
    of the rest must still occur elsewhere. The order is that of the fingerprints, so part of
    each list tells before all are looked up."""
    shared = (
        lists.select("scope", "out", F.explode("grams").alias("gram"))
        .groupBy("scope", "gram").agg(F.count("*").alias("sets"), F.max("out").alias("any_out"))
        .where("sets > 1 and any_out").select("scope", "gram")
    )
    tested = F.ceil(F.col("enough") / 4)
    reached = F.greatest(F.size("grams") - F.col("enough") + tested, F.lit(0)).cast("int")
    first = lists.select("a", "scope", tested.alias("tested"), F.explode(F.slice("grams", F.lit(1), reached)).alias("gram"))
    found = first.join(shared, ["scope", "gram"]).groupBy("a", "scope", "tested").agg(F.count("*").alias("found"))
    return found.where("found >= tested").select("a", "scope")


def _around_centres(
    met: DataFrame, sets: DataFrame, percent: int, most: int, store: Store, keep: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The links found by one centre for each group of ``met``, the groups of more than
    ``most`` sets that are left, and those of ``sets`` that may still be compared."""
    scale, kept = 100 + percent, 100 - percent
    met = common_centres(met, store)
    member = [F.col("set_id").alias("a"), F.col("centre").alias("b"), "scope"]
    size, shared = F.size("a_grams"), F.size(F.array_intersect("a_grams", "b_grams"))
    measured = store(
        compare(met.select(*member).distinct(), sets)
        .select("a", "scope", size.alias("size"), (size + F.size("b_grams") - 2 * shared).cast("long").alias("apart"))
        .withColumn("excess", scale * F.col("apart") - kept * F.col("size"))
    )
    hubs = measured.groupBy("scope").agg(F.min(F.struct("excess", "a")).alias("hub"))
    measured = measured.join(hubs, "scope").withColumn("out", F.col("excess") + F.col("hub.excess") > 0)
    spokes = measured.where("not out and a != hub.a").select("a", F.col("hub.a").alias("b"))

    # Groups that their hub connects, or with one set beside the centre, are done.
    open_groups = (
        met.join(measured.select(F.col("a").alias("set_id"), "scope", "out"), ["set_id", "scope"])
        .groupBy("gram")
        .agg(F.count_if(F.col("set_id") != F.col("centre")).alias("sets"), F.max("out").alias("any_out"))
        .where("any_out and sets > 1").select("gram")
    )
    members = store(met.join(open_groups, "gram").select(*member).distinct())
    open_sets = members.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sets = keep(sets.join(open_sets, "set_id", "left_semi"))
    measured = store(_partners(measured, scale, kept))
    differences = F.array_union(F.array_except("a_grams", "b_grams"), F.array_except("b_grams", "a_grams"))
    lists = store(compare(members, sets).select("a", "scope", F.sort_array(differences).alias("grams")))
    differing = store(
        lists.join(_hopeful(lists.join(measured, ["a", "scope"])), ["a", "scope"])
        .select("a", "scope", F.explode("grams").alias("gram"))
    )
    counts = differing.groupBy("scope", "gram").agg(F.count("*").alias("sets")).where("sets > 1")
    # Differences of one set alone are the rarest and come first; only their number counts.
    shared_differences = (
        differing.join(counts, ["scope", "gram"]).groupBy("a", "scope")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("grams"), *sketch("gram"))
        .join(measured, ["a", "scope"])
        .withColumn("node", F.when(F.col("out"), F.col("a")).otherwise(F.col("hub.a")))
        .withColumn("n", F.size("grams"))
    )
    # Sets meet in a difference that leaves enough after it.
    reached = F.greatest(F.col("n") - F.col("enough") + 1, F.lit(0)).cast("int")
    ordered = store(
        shared_differences.select(
            "a", "scope", "node", "excess", "out", "enough_out", "n", *SKETCH, (F.col("n") / F.col("apart")).alias("typical"),
            F.posexplode(F.slice("grams", F.lit(1), reached)).alias("place", "one"),
        )
        .withColumn("after", F.col("n") - F.col("place"))
        .withColumn("far", F.col("after") >= F.col("enough_out"))
        .select("a", "scope", "node", "excess", "out", "far", "typical", "after", "n", *SKETCH, "one.gram")
    )
    meetings = store(
        ordered.groupBy("scope", "gram")
        .agg(
            F.count_if(F.col("out") & F.col("far")).alias("alone"),
            F.least(F.count_if("out"), F.count_if(~F.col("out"))).alias("mixed"),
        )
        .where("alone > 1 or mixed > 0")
    )

    def meeting(kind: str, few: bool) -> DataFrame:
        size = F.col(kind)
        chosen = meetings.where(size.between(1, most) if few else size > most).select("scope", "gram")
        return (ordered.where("out and far") if kind == "alone" else ordered).join(chosen, ["scope", "gram"])

    def alike(x: DataFrame, y: DataFrame, which: Column) -> DataFrame:
        same = (F.col("x.scope") == F.col("y.scope")) & (F.col("x.gram") == F.col("y.gram")) & which
        common = F.least("x.after", "y.after", most_common("x", "y"), most_common("y", "x"))
        enough = common * 2 * scale >= F.col("x.excess") + F.col("y.excess")
        return x.alias("x").join(y.alias("y"), same & enough).select(
            F.col("x.a").alias("a"), F.col("y.a").alias("b"),
            F.struct(F.col("x.node").alias("a"), F.col("y.node").alias("b")).alias("link"),
        )

    alone, mixed = meeting("alone", few=True), meeting("mixed", few=True)
    pairs = (
        alike(alone, alone, F.col("x.a") < F.col("y.a"))
        .unionByName(alike(mixed.where("not out"), mixed.where("out"), F.lit(True)))
        .groupBy("a", "b").agg(F.min("link").alias("link"))
    )
    either = F.size(F.array_union("a_grams", "b_grams"))
    found = compare(pairs, sets).where(shared * 100 >= either * percent).select("link.*")

    left = [
        meeting(kind, few=False).select(
            F.xxhash64("scope", "gram", F.lit(kind)).alias("gram"), "scope", F.col("a").alias("set_id"), "typical"
        )
        for kind in ("alone", "mixed")
    ]
    left = store(left[0].unionByName(left[1]))
    centres = left.groupBy("gram").agg(F.max(F.struct("typical", "set_id"))["set_id"].alias("centre"))
    return spokes.unionByName(found.distinct()), stored(left.drop("typical").join(centres, "gram")), sets


def _groups(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``near_duplicate_groups`` with ``ref``, the reference of each row, and ``first``, that
    of the row with the smallest id in its group (null without words)."""
    enable_checkpoints(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", row_ref().alias("ref"))
    sets = stored(
        keyed.mapInArrow(
            _describe(words_each, percent),
            f"doc_id {doc_id}, ref long, n_shingles long, set_id long, needed int, part array<long>",
        )
    )
    with temporary(docs.sparkSession) as store:
        met = candidate_grams(sets, store)
        chosen = sets.groupBy("set_id").agg(F.min("ref").alias("ref")).join(met.select("set_id").distinct(), "set_id")
        chosen = store(chosen)
        texts = keyed.where(RefFilter(chosen).may_hold(F.col("ref"))).select("ref", "text")
        full = store(
            texts.join(chosen, "ref").select("set_id", "text").mapInArrow(_full_sets(words_each), "set_id long, grams array<long>")
            .dropDuplicates(["set_id"])
        )
        links = similar_pairs(met, full, percent)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = connected_components(links, nodes).withColumnRenamed("node", "set_id")

    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "ref")
    least = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min(by_id).alias("least"))
    groups = least.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = groups.groupBy("label").agg(F.min("least").alias("first"))
    of_set = groups.join(smallest, "label").select("set_id", "first")
    return (
        sets.select("doc_id", "ref", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(of_set, "set_id", "left")
        .select(
            "doc_id", "ref", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.col("first.ref").alias("first")
        )
    )


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """The group of every text: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, its own included.

    A null text or one without words is in no group but its own. Copies have one set
    and are compared once. A null id stays a row; it is never the smallest unless
    all ids of its group are null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _groups(docs, words_each, percent).drop("ref", "first")


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id, nulls last.

    Where different texts of a group share that id, one of them stays, and of rows that
    repeat with id and text one does. Texts without words stay unless so repeated. All
    columns are kept.
    """
    judged = _groups(docs, words_each, percent).groupBy("ref").agg(
        F.count("*").alias("rows"), F.max(F.coalesce(F.col("first") != F.col("ref"), F.lit(False))).alias("drop")
    )
    judged = stored(judged.where("drop or rows > 1"))
    keyed = docs.select(F.struct(*columns_of(docs)).alias("doc"), row_ref().alias("ref"))
    touched = RefFilter(judged).may_hold(F.col("ref"))
    looked_up = keyed.where(touched).join(judged, "ref", "left")
    repeated = looked_up.where("not drop").groupBy("ref").agg(F.first("doc").alias("doc"))
    single = looked_up.where("drop is null").select("doc")
    return keyed.where(~touched).select("doc").unionByName(single).unionByName(repeated.select("doc")).select("doc.*")
