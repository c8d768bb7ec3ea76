from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from keyfold.llm import filter_audit


def _failed(text, first_copy):
    words = [w for w in (text or "").translate({i: 32 for i in (9, 10, 11, 12, 13)}).split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text or "")
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * capitals > 2 * len(text or ""),
        "D": any(c in "#$%&*|" for c in text or ""),
        "E": not first_copy,
    }


def _plain_audit(rows, labels):
    """Runs the filters one after another over the documents, for each order."""
    first = {}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", doc_id)
    parts = {}
    for doc_id, text, source in rows:
        parts.setdefault(source or "", []).append((_failed(text, first[text or ""] == doc_id), *labels.get(doc_id, (0, 0))))
    report = {}
    for part, documents in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                removed = [d for d in left if d[0][name]]
                before = len([d for d in documents if d[0][name]]) - len(removed)
                alone = sum(d[0][name] and sum(d[0].values()) == 1 for d in documents)
                left = [d for d in left if not d[0][name]]
                report[part, "".join(order), step] = [len(left), len(removed), before, alone, sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)]
                total[name] += len(removed)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                report[part, "".join(order), step].append(total[name])
    return report


def test_every_order_equals_a_plain_run(spark, documents, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = [tuple(r) for r in documents.select("doc_id", "text", "source").collect()]
    expected = _plain_audit(rows, {r.doc_id: (r.quality, r.toxic) for r in labels.collect()})
    found = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_filters(documents, labels).collect()}
    assert found == expected


def test_odd_tables(spark, documents, empty, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert filter_audit.audit_filters(empty, labels).count() == 0
    again = documents.select("doc_id", "text", "source").limit(1)
    counts = filter_audit.count_failures(again.union(again), labels.withColumn("toxic", F.lit(None).cast("int")))
    repeated = counts.groupBy((F.col("fails") >= 16).alias("copy")).agg(F.sum("documents"), F.sum("toxic")).collect()
    assert sorted(map(tuple, repeated)) == [(False, 1, 0), (True, 1, 0)]


def test_tensors_of_other_sizes():
    counts = np.arange(24).reshape(2, 3, 2, 2)
    kept_and_removed = filter_audit.audit_orders(counts)[0, :, :, :2]
    # documents of the first part: 0 pass both, 1 fails the second only, 2 fail the first only, 3 fail both
    assert kept_and_removed.tolist() == [[[1, 5], [0, 1]], [[2, 4], [0, 2]]]
