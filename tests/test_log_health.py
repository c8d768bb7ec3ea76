"""Log health checks on small made-up logs that do have gaps and keys spread over partitions."""

import base64
import json
import random

import pytest
from keyfold.plans.log_health import offset_gaps


@pytest.mark.parametrize("width", [3, 1 << 16])
def test_offset_gaps_match_brute_force(spark, width):
    rnd = random.Random(7)
    present = {p: sorted(rnd.sample(range(0, 400), 150)) for p in range(3)}
    rows = [(p, o) for p, offs in present.items() for o in offs]
    rows += rows[:20]  # repeated positions count once
    df = spark.createDataFrame(rows, "partition int, offset long")
    got = sorted(tuple(r) for r in offset_gaps(df, width).collect())
    want = []
    for p, offs in present.items():
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.append((p, a + 1, b - 1, b - a - 1))
    assert got == sorted(want)


def _message(key: int) -> bytes:
    # Made-up change message for the test.
    raw = key.to_bytes(max(1, (key.bit_length() + 7) // 8), "big")
    return json.dumps({"payload": {"ID": {"scale": 0, "value": base64.b64encode(raw).decode()}}}).encode()


def test_keys_in_several_partitions_are_found(spark, scratch):
    from keyfold.plans.log_health import key_partition_check
    from keyfold.sources.logs import LOG_SCHEMA

    rows = [(0, 0, _message(1)), (1, 0, _message(1)), (0, 1, _message(2)), (2, 5, _message(3)), (2, 6, _message(3))]
    change_log = spark.createDataFrame(
        [(None, v, "t", p, o, None, 0) for p, o, v in rows + rows[:1]], LOG_SCHEMA
    )
    change_log.write.parquet(f"{scratch}/change_log.parquet")
    empty = spark.createDataFrame([], LOG_SCHEMA)
    empty.write.parquet(f"{scratch}/bare_log.parquet")
    empty.write.parquet(f"{scratch}/after_log.parquet")
    got = [tuple(r) for r in key_partition_check(spark, scratch).collect()]
    assert got == [("change_log", 1, 2, 2)]
