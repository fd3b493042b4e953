"""A plain, row-by-row replay of a change log, giving the expected results in tests."""

from __future__ import annotations

UPPER = str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def normalise(op):
    return None if op is None else op.strip(" ").translate(UPPER)


def status(c):
    norm = normalise(c["op"])
    if norm not in ("INSERT", "UPDATE", "DELETE"):
        return "bad_op"
    if norm in ("UPDATE", "DELETE") and c["id"] is None:
        return "null_id"
    if norm in ("INSERT", "UPDATE") and c["salary"] is None:
        return "null_salary"
    return "ok"


def replay(table_rows, changes, last_id=None):
    """Apply batches one at a time; returns (rows, audit, last id)."""
    unique = {}
    for c in changes:
        unique.setdefault(c["change_id"], c)
    ok = [dict(c, op_norm=normalise(c["op"])) for c in unique.values() if status(c) == "ok"]
    table = {r["id"]: dict(r) for r in table_rows}
    counter = last_id if last_id is not None else max(table, default=0)
    audit = []
    for b in sorted({c["batch_id"] for c in ok}):
        batch = [c for c in ok if c["batch_id"] == b]
        for c in sorted((c for c in batch if c["op_norm"] == "INSERT"), key=lambda c: (c["seq"], c["change_id"])):
            counter += 1
            table[counter] = {"id": counter, "first_name": c["first_name"], "last_name": c["last_name"], "salary": c["salary"]}
        updates = {}
        for c in batch:
            if c["op_norm"] == "UPDATE":
                updates.setdefault(c["id"], []).append(c)
        for key, cs in updates.items():
            top = max(c["seq"] for c in cs)
            winners = [c for c in cs if c["seq"] == top]
            if len(winners) == 1 and key in table:
                audit.append((key, b, winners[0]["change_id"], table[key]["salary"], winners[0]["salary"]))
                table[key]["salary"] = winners[0]["salary"]
        for c in batch:
            if c["op_norm"] == "DELETE":
                table.pop(c["id"], None)
    out = sorted(((r["id"], r["first_name"], r["last_name"], r["salary"]) for r in table.values()), key=repr)
    return out, sorted(audit, key=repr), counter


def replay_history(table_rows, changes, last_id=None):
    """Versions (id, first, last, salary, valid_from, valid_to, is_current) from a row-by-row replay."""
    unique = {}
    for c in changes:
        unique.setdefault(c["change_id"], c)
    ok = [dict(c, op_norm=normalise(c["op"])) for c in unique.values() if status(c) == "ok"]
    open_versions = {r["id"]: [r["id"], r["first_name"], r["last_name"], r["salary"], None] for r in table_rows}
    closed = []
    counter = last_id if last_id is not None else max(open_versions, default=0)
    for b in sorted({c["batch_id"] for c in ok}):
        batch = [c for c in ok if c["batch_id"] == b]
        for c in sorted((c for c in batch if c["op_norm"] == "INSERT"), key=lambda c: (c["seq"], c["change_id"])):
            counter += 1
            open_versions[counter] = [counter, c["first_name"], c["last_name"], c["salary"], b]
        updates = {}
        for c in batch:
            if c["op_norm"] == "UPDATE":
                updates.setdefault(c["id"], []).append(c)
        for key, cs in updates.items():
            top = max(c["seq"] for c in cs)
            winners = [c for c in cs if c["seq"] == top]
            if len(winners) == 1 and key in open_versions:
                v = open_versions[key]
                closed.append(tuple(v) + (b, False))
                open_versions[key] = [v[0], v[1], v[2], winners[0]["salary"], b]
        for c in batch:
            if c["op_norm"] == "DELETE" and c["id"] in open_versions:
                closed.append(tuple(open_versions.pop(c["id"])) + (b, False))
    current = [tuple(v) + (None, True) for v in open_versions.values()]
    return sorted(closed + current, key=repr)
