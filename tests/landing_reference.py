"""A plain-Python statement of the CSV loading rules, file by file.

Used by the tests as the brute-force version of the Spark loader: it decodes,
parses, cleans headers, normalises missing values and infers types with the
standard library only, one file at a time.
"""

from __future__ import annotations

import csv
import io
import re

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def decode(data: bytes) -> str:
    for enc in ("utf-8", "utf-8-sig", "cp1252", "latin-1"):
        try:
            text = data.decode(enc)
            return text[1:] if text.startswith("\ufeff") else text
        except UnicodeDecodeError:
            continue
    raise ValueError("undecodable")


def clean(name: str) -> str:
    s = re.sub(r"[^A-Z0-9]+", "_", name.upper()).strip("_")
    s = s or "COL"
    return "COL_" + s if s[0].isdigit() else s


def unique(names):
    out = []
    for n in names:
        cand, k = n, 0
        while cand in out:
            k += 1
            cand = f"{n}_{k}"
        out.append(cand)
    return out


def infer(values):
    present = [v for v in values if v is not None]
    if not present:
        return "double"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and abs(int(v)) < 2 ** 63 for v in present):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
        return "double"
    if len(present) == len(values) and all(v.lower() in ("true", "false") for v in present):
        return "boolean"
    return "string"


def header_name(cell: str, place: int) -> str:
    return clean(cell) if cell else f"UNNAMED_{place}"


def parse(data: bytes):
    """(raw headers, data lines as lists of cells or None for blank lines) or None."""
    records = [r or None for r in csv.reader(io.StringIO(decode(data), newline=""))]
    while records and records[0] is None:
        records.pop(0)
    return (records[0], records[1:]) if records else None


def load_folder(files):
    """files: list of (file_name, bytes). Returns report rows and schema rows."""
    report, schemas, claimed = [], [], set()
    for name, data in sorted((f for f in files if f[0].endswith(".csv")),
                             key=lambda f: f[0].encode()):
        table = clean(name[:-4])
        parsed = parse(data)
        if parsed is None:
            report.append((name, table, "failed", None))
            continue
        header, body = parsed
        if any(r is not None and len(r) > len(header) for r in body):
            report.append((name, table, "failed", None))
            continue
        lines = [r for r in body if r is not None]
        if not lines:
            report.append((name, table, "skipped", 0))
            continue
        if table in claimed:
            report.append((name, table, "failed", None))
            continue
        claimed.add(table)
        rows = []
        for r in lines:
            cells = [(r[i] if i < len(r) else "") for i in range(len(header))]
            cells = [None if c in MISSING else c for c in cells]
            if any(c is not None for c in cells):
                rows.append(cells)
        report.append((name, table, "loaded", len(rows)))
        names = unique([header_name(h, i) for i, h in enumerate(header)])
        for i, h in enumerate(header):
            schemas.append((name, i + 1, h, names[i], infer([r[i] for r in rows])))
    return report, schemas
