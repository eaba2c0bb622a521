"""Settings that jobs make in the session they are given."""

import pyarrow as pa

from ledgerwatch import session
from ledgerwatch.llm import queries


def test_tasks_stay_small_unless_the_session_has_its_own_sizes(spark):
    part, skew = session.TASK_SIZES
    fresh = spark.newSession()
    fresh.conf.set(part, "32m")
    session.prepare(fresh)
    assert fresh.conf.get(part) == "32m" and fresh.conf.get(skew) == session.TASK_SIZES[skew]


def test_long_texts_go_to_python_in_small_batches(spark, out_dir):
    fresh = spark.newSession()
    fresh.range(0, 300, 1, 1).selectExpr("id", "repeat('long text ', 10000) AS text").write.parquet(f"{out_dir}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    got = queries.table(fresh, out_dir, "documents").mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in got) == 300 and max(r["bytes"] for r in got) < 5 << 20
