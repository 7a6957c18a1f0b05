"""Brute-force, row-by-row models of the merge modes, for checking the Spark plans.

These apply batches one after another in plain Python, exactly as the rules
read; they are slow and only meant for small test tables.
"""

from __future__ import annotations

import decimal

import pandas as pd

CONTRACT = ["slip_seq_id", "creation_date", "site_id", "start_date", "end_date", "duration",
            "item_count", "amount_rp", "line_count", "_ingestion_time", "_source_file"]
PAYLOAD = ["AMOUNT_RP", "ITEM_COUNT", "LINE_COUNT", "END_DATE", "START_DATE", "SITE_ID",
           "DURATION", "TENDER_TYPE"]


def _v(x):
    if x is None or (isinstance(x, float) and x != x) or x is pd.NaT:
        return (0, 0)
    if isinstance(x, pd.Timestamp):
        return (1, x.value)
    return (1, x)


def _rank(op):
    return {"D": 3, "U": 2, "I": 1}.get(op, 0) if isinstance(op, str) else 0


def change_key(r: dict) -> tuple:
    return (_v(r["CREATION_DATE"]), _v(r["_INGESTION_TIME"]), _v(r["_SOURCE_FILE"]),
            _rank(r["OPERATION_TYPE"]), *[_v(r.get(c)) for c in PAYLOAD], _v(r["OPERATION_TYPE"]))


def amount(x):
    if x is None or (isinstance(x, float) and x != x):
        return None
    d = decimal.Decimal(repr(float(x))).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None if abs(d) >= decimal.Decimal(10) ** 16 else d


def cast(r: dict) -> dict:
    return {"slip_seq_id": r["SLIP_SEQ_ID"], "creation_date": r["CREATION_DATE"], "site_id": r["SITE_ID"],
            "start_date": r["START_DATE"], "end_date": r["END_DATE"], "duration": r["DURATION"],
            "item_count": r["ITEM_COUNT"], "amount_rp": amount(r["AMOUNT_RP"]), "line_count": r["LINE_COUNT"],
            "_ingestion_time": r["_INGESTION_TIME"], "_source_file": r["_SOURCE_FILE"]}


def _null(x):
    return x is None or x is pd.NaT or (isinstance(x, float) and x != x)


def apply_strict(state: dict, batch_rows: list[dict]) -> None:
    """One strict merge of a batch into ``state`` (key -> contract row), in place."""
    winners: dict = {}
    for r in batch_rows:
        k = r["SLIP_SEQ_ID"]
        if _null(k):
            continue
        if k not in winners or change_key(r) > change_key(winners[k]):
            winners[k] = r
    for k, r in winners.items():
        op = r["OPERATION_TYPE"]
        if k in state:
            if op == "D":
                del state[k]
            elif op == "U":
                new, old = r["CREATION_DATE"], state[k]["creation_date"]
                if not _null(new) and not _null(old) and new >= old:
                    state[k] = cast(r)
        elif op == "I":
            state[k] = cast(r)


def utc(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamp columns as UTC-aware values, whatever the reader produced."""
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].dt.tz_localize("UTC") if out[c].dt.tz is None else out[c].dt.tz_convert("UTC")
    return out


def strict_by_runs(current: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    current, changes = utc(current), utc(changes)
    state = {r["slip_seq_id"]: r for r in current.to_dict("records")}
    rows = changes.to_dict("records")
    by_run: dict = {}
    for r in rows:
        by_run.setdefault(r["_INGESTION_TIME"], []).append(r)
    for t in sorted(by_run):
        apply_strict(state, by_run[t])
    return pd.DataFrame(list(state.values()), columns=CONTRACT)


def strict_one_batch(current: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    current, changes = utc(current), utc(changes)
    state = {r["slip_seq_id"]: r for r in current.to_dict("records")}
    apply_strict(state, changes.to_dict("records"))
    return pd.DataFrame(list(state.values()), columns=CONTRACT)


def strict_outcomes_by_runs(current: pd.DataFrame, changes: pd.DataFrame) -> list[tuple]:
    """(key, ingestion time, outcome) for every batch winner, merging run after run."""
    current, changes = utc(current), utc(changes)
    state = {r["slip_seq_id"]: r for r in current.to_dict("records")}
    by_run: dict = {}
    for r in changes.to_dict("records"):
        by_run.setdefault(r["_INGESTION_TIME"], []).append(r)
    out = []
    for t in sorted(by_run):
        winners: dict = {}
        for r in by_run[t]:
            k = r["SLIP_SEQ_ID"]
            if _null(k):
                continue
            if k not in winners or change_key(r) > change_key(winners[k]):
                winners[k] = r
        for k, r in winners.items():
            op = r["OPERATION_TYPE"]
            if op not in ("I", "U", "D"):
                outcome = "ignored_operation"
            elif op == "I":
                outcome = "ignored_present" if k in state else "inserted"
            elif op == "D":
                outcome = "deleted" if k in state else "ignored_absent"
            elif k not in state:
                outcome = "ignored_absent"
            else:
                new, old = r["CREATION_DATE"], state[k]["creation_date"]
                if _null(new) or _null(old):
                    outcome = "ignored_null_sequence"
                elif new >= old:
                    outcome = "updated"
                else:
                    outcome = "ignored_stale"
            out.append((k, t, outcome))
        apply_strict(state, by_run[t])
    return out


# --- landing lines, parsed with Python's csv module ------------------------------

def _fields(line: str) -> list[str]:
    import csv
    return next(csv.reader([line])) if line != "" else [""]


def landing_parse(lines: pd.DataFrame) -> dict:
    """file_path -> (header names, [(line_no, raw line, fields)]) for data lines."""
    out: dict = {}
    for path, g in lines.sort_values("line_no").groupby("file_path"):
        rows = list(g.itertuples(index=False))
        header_line = [r.line for r in rows if r.line_no == 1]
        header = ([h.strip().upper() for h in _fields(header_line[0].rstrip("\r").lstrip("\ufeff"))]
                  if header_line else [])
        data = []
        for r in rows:
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_no > 1 and text != "":
                data.append((r.line_no, text, _fields(text)))
        out[path] = (header, data)
    return out


def default_operations(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for path, (header, data) in landing_parse(lines).items():
        for line_no, _, fields in data:
            if "OPERATION_TYPE" in header:
                i = header.index("OPERATION_TYPE")
                value = fields[i] if i < len(fields) else None
                out.append((path, line_no, value if value != "" else None))
            else:
                out.append((path, line_no, "I"))
    return sorted(out, key=lambda r: (r[0], r[1]))
