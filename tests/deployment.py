"""Build a small deployment folder of tables for end-to-end tests.

Accounts, tabs, stored rows and landed files are made up for the tests; the header
vocabulary and error hints are copied from the smallest test-data folder.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

ACCOUNT_COLUMNS = [
    "sheet_row", "enabled", "operating_state", "run_order", "client_name", "account_name",
    "account_id", "book_id", "book_name", "wants_conversion", "wants_keyword", "wants_daily",
    "owner", "memo", "last_run_at", "last_result", "last_path", "error_text",
]

DAILY = "데일리SA_RAW"
MINIMAL_HEADER = ["날짜", "캠페인", "수입"]


def account(row, account_id, book_id, **kw):
    base = dict(
        sheet_row=row, enabled="TRUE", operating_state="운영중", run_order=str(row), client_name=f"client{row}",
        account_name=f"acct{row}", account_id=account_id, book_id=book_id, book_name="", wants_conversion="TRUE",
        wants_keyword="TRUE", wants_daily="TRUE", owner="", memo="", last_run_at="", last_result="", last_path="",
        error_text="",
    )
    base.update(kw)
    return base


def csv_file(report, account_id, header, rows, day="2026.05.23.") -> bytes:
    lines = [f"{report}({day}~{day}),{account_id}", ",".join(header)]
    lines += [",".join(r) for r in rows]
    return ("\r\n".join(lines) + "\r\n").encode("utf-8")


def build(data_dir: str, accounts, tabs, stored, files, policy=None, report_defs=None) -> str:
    """Write the tables under a fresh folder and return it.

    ``tabs``: (target_id, book_id, tab, headers); ``stored``: (target_id, row_no, cells);
    ``files``: (file name, bytes, modification time).
    """
    out = tempfile.mkdtemp(prefix="deployment-")
    src = os.path.join(data_dir, "sf0.001")
    for name in ("header_vocab", "error_hints"):
        pd.read_parquet(os.path.join(src, f"{name}.parquet")).to_parquet(os.path.join(out, f"{name}.parquet"))
    if report_defs is None:
        report_defs = pd.read_parquet(os.path.join(src, "report_defs.parquet")).iloc[0:0]
    report_defs.to_parquet(os.path.join(out, "report_defs.parquet"))
    pd.DataFrame(accounts, columns=ACCOUNT_COLUMNS).astype({"sheet_row": "int64"}).to_parquet(os.path.join(out, "ad_accounts.parquet"))
    pd.DataFrame(tabs, columns=["target_id", "book_id", "tab", "headers"]).astype({"target_id": "int64"}).to_parquet(
        os.path.join(out, "sheet_tabs.parquet")
    )
    pd.DataFrame(stored or [(0, 0, [])], columns=["target_id", "row_no", "cells"]).astype({"target_id": "int64", "row_no": "int64"}).iloc[
        0 if stored else 1:
    ].to_parquet(os.path.join(out, "sheet_rows.parquet"))
    pol = policy or [(0, "tab_allow_list", "*", "Y")]
    pd.DataFrame(pol, columns=["rule_id", "setting", "scope_id", "value"]).astype({"rule_id": "int64"}).to_parquet(
        os.path.join(out, "sheet_policy.parquet")
    )
    lf = pd.DataFrame(
        [(f"/landing/{n}", t or dt.datetime(2026, 5, 24, 9, 0), len(b), b) for n, b, t in files],
        columns=["path", "modification_time", "length", "content"],
    )
    lf["modification_time"] = lf["modification_time"].astype("datetime64[us]")
    lf.to_parquet(os.path.join(out, "landing_files.parquet"))
    runs = pd.read_parquet(os.path.join(src, "run_outcomes.parquet")).iloc[0:0]
    runs.to_parquet(os.path.join(out, "run_outcomes.parquet"))
    return out
