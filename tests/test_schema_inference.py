"""Schema inference and inferred-schema inspection against a plain-Python statement of the rules."""

import base64
import binascii
import json
import os

import pyarrow.parquet as pq

from keyfold.plans import schemas


def _json_type(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "struct"
    return "array"


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if {a, b} == {"bigint", "double"}:
        return "double"
    return "string"


def _leaves(docs):
    """Leaf path -> merged type, following the stated inference rules."""
    types, nested = {}, {}
    for doc in docs:
        for k, v in doc.items():
            t = _json_type(v)
            if t == "struct":
                nested.setdefault(k, []).append(v)
            types[k] = _merge(types.get(k), t) if k in types else t
    out = {}
    for k, t in types.items():
        if t == "struct":
            for path, lt in _leaves(nested[k]).items():
                out[f"{k}.{path}"] = lt
        else:
            out[k] = t or "string"
    return out


def _objects(path, first=None):
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    seen, rows = set(), []
    for r in sorted(t, key=lambda r: (r["offset"], r["partition"])):
        if (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        rows.append(r)
    if first:
        rows = rows[:first]
    docs = []
    for r in rows:
        if r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode())
        except ValueError:
            continue
        if isinstance(doc, dict):
            docs.append(doc)
    return rows, docs


def test_merged_schema_matches_the_rules(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    _, docs = _objects(os.path.join(tables, "after_log.parquet"))
    want = _leaves(docs)
    got = {r.field_path: r.data_type for r in schemas.infer_schema_full_log(spark, tables).collect()}
    assert got == want


def _key(text):
    if not isinstance(text, str):
        return None
    try:
        raw = base64.b64decode(text, validate=True)
    except (binascii.Error, ValueError):
        return None
    n = int.from_bytes(raw, "big") if raw else 0
    return n if n < 2**63 else None


def test_inspection_uses_the_sample_schema(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    path = os.path.join(tables, "after_log.parquet")
    _, sample_docs = _objects(path, first=100)
    after_fields = sorted(k.split(".")[2] for k in _leaves(sample_docs) if k.startswith("payload.after."))
    df = schemas.inspect_inferred(spark, tables)
    assert df.columns == ["partition", "offset", *sorted(set(after_fields)), "ID_numeric"]
    got = {(r.partition, r.offset): r for r in df.collect()}
    rows, _ = _objects(path)
    assert len(got) == len(rows)
    for r in rows:
        row = got[(r["partition"], r["offset"])]
        try:
            doc = json.loads(r["value"].decode()) if r["value"] is not None else None
        except ValueError:
            doc = None
        after = (doc or {}).get("payload", {}) if isinstance(doc, dict) else {}
        after = after.get("after") if isinstance(after, dict) else None
        if not isinstance(after, dict):
            assert row.ID_numeric is None and row.FIRST_NAME is None
            continue
        ident = after.get("ID") if isinstance(after.get("ID"), dict) else {}
        assert row.ID_numeric == _key(ident.get("value")), r
        if isinstance(after.get("FIRST_NAME"), str):
            assert row.FIRST_NAME == after["FIRST_NAME"]
