"""Deal documents into shards of bounded size by extendible hashing.

A shard is named by the leading bits of its rows' addresses. All rows start in
one shard; only shards over the byte limit are split, on one more bit each, so
their number follows the data and no row of another shard moves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Address bits: those of the key first, then those of the row, which only
#: matter where one key alone is over the limit.
KEY_BITS, ROW_BITS = 40, 22
BITS = KEY_BITS + ROW_BITS
#: Most bits by which sizes are counted in one pass.
STEP = 12


def address(key: str) -> Column:
    """Where a row belongs, as a number of ``BITS`` bits."""
    by_key = F.xxhash64(key).bitwiseAND(F.lit((1 << KEY_BITS) - 1))
    by_row = F.xxhash64("doc_id", "text", F.lit(1)).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return F.shiftleft(by_key, ROW_BITS).bitwiseOR(by_row)


def build_directory(addressed: DataFrame, max_bytes: int) -> pd.DataFrame:
    """The shards of rows with ``address`` and ``size``: ``depth``, ``prefix``
    and ``bytes``, in address order.

    Sizes are summed by the next bits, for all rows first and then for oversized shards
    only. There are as many bits as these shards should need on average, so the driver
    holds a few entries per shard, never rows.
    """
    done: list[tuple[int, int, int]] = []
    depth, rows = 0, addressed
    average = addressed.agg(F.sum("size")).first()[0] or 0
    while True:
        bits = math.ceil(math.log2(max(2.0, 2 * average / max_bytes)))
        above, depth = depth, min(depth + min(bits, STEP), BITS)
        prefix = F.shiftright("address", BITS - depth)
        counted = rows.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("bytes"))
        sizes = {(depth, r["prefix"]): r["bytes"] for r in counted.collect()}
        levels = [sizes]
        for level in range(depth - 1, above - 1, -1):
            upper: dict[tuple[int, int], int] = {}
            for (_, p), n in levels[-1].items():
                upper[level, p >> 1] = upper.get((level, p >> 1), 0) + n
            levels.append(upper)
        sums = {k: n for level in levels for k, n in level.items()}
        pending, oversized = list(levels[-1]), []
        while pending:
            at, p = pending.pop()
            if sums[at, p] <= max_bytes or at == BITS:
                done.append((at, p, sums[at, p]))
            elif at == depth:
                oversized.append(p)
            else:
                pending += [x for x in ((at + 1, 2 * p), (at + 1, 2 * p + 1)) if x in sums]
        if not oversized:
            break
        average = sum(sizes[depth, p] for p in oversized) / len(oversized)
        large = addressed.sparkSession.createDataFrame([(p,) for p in oversized], "large long")
        rows = rows.join(F.broadcast(large), prefix == F.col("large"), "left_semi")
    out = pd.DataFrame(done, columns=["depth", "prefix", "bytes"])
    start = [p << (BITS - d) for d, p in zip(out["depth"], out["prefix"], strict=True)]
    return out.assign(start=np.array(start, np.int64)).sort_values("start", ignore_index=True)


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """The shard of every row: ``doc_id``, ``shard`` (its address bits), ``n_bytes``
    of the row's text and ``shard_bytes`` of the whole shard.

    Rows of one ``key`` stay together unless they alone exceed ``max_bytes``; then
    they are split by their own content. Only a single text, or exact repeats of
    one row, can leave a shard over the limit. Null keys count as one key, null
    texts as no bytes; other columns are ignored.
    """
    addressed = docs.select("doc_id", address(key).alias("address"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    directory = build_directory(addressed.select("address", "size"), max_bytes)
    names = [f"{p:0{d}b}" if d else "" for d, p in zip(directory["depth"], directory["prefix"], strict=True)]
    shared = docs.sparkSession.sparkContext.broadcast(directory.assign(shard=names))

    @F.pandas_udf("shard string, shard_bytes long")
    def find(addresses: pd.Series) -> pd.DataFrame:
        shards = shared.value
        place = np.searchsorted(shards["start"].to_numpy(), addresses.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard": shards["shard"].to_numpy()[place], "shard_bytes": shards["bytes"].to_numpy()[place]})

    found = addressed.withColumn("found", find("address"))
    return found.select("doc_id", "found.shard", F.col("size").alias("n_bytes"), "found.shard_bytes")
