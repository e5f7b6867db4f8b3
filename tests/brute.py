"""Plain-Python versions of the load rules, for checking the Spark plans on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from ledgerline.schema import TRANSACTION_FIELDS

DATE_SHAPE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def distinct_payloads(payloads: list[dict]) -> list[dict]:
    seen, out = set(), []
    for p in payloads:
        if p["payload_id"] not in seen:
            seen.add(p["payload_id"])
            out.append(p)
    return out


def transactions_of(body: str):
    """The transaction array of a body, or None when the body is invalid."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
        return None
    txs = doc["data"].get("transactions")
    return txs if isinstance(txs, list) else None


def parse_date(text):
    if not isinstance(text, str) or not DATE_SHAPE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def records(data_dir: str) -> list[dict]:
    """Every transaction object of every valid body, with its order keys."""
    out = []
    for p in distinct_payloads(read(data_dir, "api_payloads")):
        txs = transactions_of(p["body"])
        if txs is None:
            continue
        for pos, t in enumerate(txs):
            rec = {f: t.get(f) for f in TRANSACTION_FIELDS}
            rec["date_text"] = rec["date"]
            rec["date"] = parse_date(rec["date"])
            sub = t.get("subtransactions")
            rec["subtransactions"] = None if sub is None else json.dumps(sub)
            rec.update(payload_id=p["payload_id"], budget_id=p["budget_id"],
                       fetched_at=p["fetched_at"], position=pos)
            out.append(rec)
    return out


def order_key(rec: dict):
    return (rec["fetched_at"], rec["payload_id"], rec["position"])


def winners(recs: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in recs:
        if r["id"] is None or r["date"] is None:
            continue
        if r["id"] not in best or order_key(r) > order_key(best[r["id"]]):
            best[r["id"]] = r
    return best


def upsert(ledger: list[dict], recs: list[dict]) -> dict[str, dict]:
    out = {row["id"]: dict(row) for row in ledger}
    for id_, r in winners(recs).items():
        out[id_] = {**{f: r[f] for f in TRANSACTION_FIELDS}, "budget_id": r["budget_id"]}
    return out


def same(field: str, a, b) -> bool:
    if field == "subtransactions" and a is not None and b is not None:
        try:
            return json.loads(a) == json.loads(b)
        except ValueError:
            return a == b
    return a == b
