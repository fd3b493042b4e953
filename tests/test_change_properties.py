"""Random change logs: the declarative apply equals a row-by-row replay."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import rows
from replay import replay, replay_history
from tallyfold.operators import changes as ch
from tallyfold.sources.tables import EMPLOYEE_SCHEMA
from tallyfold.streaming.changes import CHANGES_SCHEMA

OPS = ["INSERT", "UPDATE", "DELETE", "update", " Delete ", "insert", "UPSERT", "", None]


def random_case(seed: int):
    rnd = random.Random(seed)
    ids = sorted(rnd.sample(range(1, 40), rnd.randint(0, 12)))
    table = [
        {"id": i, "first_name": rnd.choice(["A", None, ""]), "last_name": f"L{i % 3}", "salary": rnd.randint(-1, 9) * 100}
        for i in ids
    ]
    log = []
    cid = 0
    for batch in range(1, rnd.randint(2, 7)):
        for seq in range(1, rnd.randint(1, 8)):
            cid += 1
            op = rnd.choice(OPS)
            target = rnd.choice([None] + list(range(1, 50)))
            salary = rnd.choice([None, 0, 5, 7, 2147483647])
            made = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=cid)
            change = {
                "change_id": cid, "batch_id": batch * 10, "seq": rnd.choice([seq, seq, 1]), "op": op, "id": target,
                "first_name": "N", "last_name": "M", "salary": salary, "changed_at": made, "received_at": made,
            }
            log.append(change)
            if rnd.random() < 0.1:
                log.append(dict(change))
    return table, log


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_random_logs_match_replay(spark, seed):
    table_rows, log = random_case(seed)
    table = spark.createDataFrame([tuple(r.values()) for r in table_rows], EMPLOYEE_SCHEMA)
    changes = spark.createDataFrame([tuple(c.values()) for c in log], CHANGES_SCHEMA)
    result = ch.apply_change_log(table, changes)
    expected, audit, last = replay(table_rows, log)
    assert rows(result.table) == expected
    assert rows(result.audit) == audit
    assert result.last_id == last
    assert rows(ch.employee_history(table, changes)) == replay_history(table_rows, log)
