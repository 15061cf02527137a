"""The conformed submission rows against a row-by-row Python version of the same rules, over
the whole sf0.001 submission table (the dictionary included)."""

import datetime
import math
import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from tallyfold.jobs import checks

ANY_CASE = {"n/a", "#n/a", "-", "$-", "#div/0!", "false", "null"}
EXACT = {"NA", "None", "NaN", "nan"}
MEASURES = ["NLA", "GFA", "Leased_Area", "Vacant_Area", "Avg_Gross_Rent", "New_Supply", "Leased_Area_End_Of_Q",
            "Total_Supply", "Leased_Rooms", "Occupancy", "Leased_Units", "Avg_Rent", "Total_Launched_Units",
            "Total_Sold_Units", "Available_Units", "Quarterly_Sales", "Primary_Price"]
FOLDED = ["Project_Name", "Sub_Project_Name", "Developer", "Constructor", "Operator", "Project_District_Name",
          "Project_City_Name", "Construction_Status"]
GRADED = {"HOTEL", "OFFICE", "APARTMENT", "SERVICED_APARTMENT"}
TYPED = {"RETAIL", "VLTH", "APARTMENT"}


def clean(v, titled=True):
    if v is None:
        return None
    v = re.sub(r"\s+", " ", v).strip()
    if not v:
        return None
    if re.fullmatch(r"-?[0-9]+\.0", v):
        v = v[:-2]
    if v.lower() in ANY_CASE or v in EXACT or v == "0":
        return None
    return v.title() if titled else v


def fold(v):
    if v is None:
        return None
    s = "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.combining(ch))
    return s.replace("đ", "d").replace("Đ", "D")


def key(v):
    return None if v is None else v.strip().lower()


def number(v):
    if v is None:
        return None
    t = v.strip().replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    x = float(t)
    return None if math.isinf(x) else x


def file_sector(name):
    tokens = name.split(".")[0].split("_")
    code = tokens[1 if tokens[0].upper() in ("PM", "TENANT", "UPDATE") else 0].strip().upper()
    return {"APT": "APARTMENT", "SA": "SERVICED_APARTMENT"}.get(code, code)


def file_date(name):
    last = name.split(".")[0].split("_")[-1]
    try:
        return int(last) if re.fullmatch(r"[0-9]{8}", last) and datetime.datetime.strptime(last, "%Y%m%d") else None
    except ValueError:
        return None


def reference_rows(base_dir):
    rows = pq.read_table(os.path.join(base_dir, "sector_rows.parquet")).to_pylist()
    entries = sorted(pq.read_table(os.path.join(base_dir, "dictionary_entries.parquet")).to_pylist(),
                     key=lambda e: e["entry_id"])
    lookup = {}
    for e in entries:
        if e["raw_value"] is None:
            continue
        lookup.setdefault((e["domain"], e["sector"] if e["domain"] == "Type" else None, key(e["raw_value"])),
                          e["cleaned_value"])
    out = []
    for r in rows:
        data = {k: v for k, v in r.items() if k not in ("_file", "_row")}
        if all(v is None for v in data.values()):
            continue
        if data["Project_Name"] is None:
            data["Project_Name"] = data["Sub_Project_Name"]
        c = {k: clean(v) for k, v in data.items()}
        for k in FOLDED:
            c[k] = fold(c[k])
        sector = file_sector(r["_file"])
        if c["Developer"] is None:
            c["Developer"] = "No Information"
        if c["Grade"] is None and sector in GRADED:
            c["Grade"] = "Unrated"
        city = lookup.get(("City", None, key(c["Project_City_Name"])))
        district = lookup.get(("District", None, key(c["Project_District_Name"])))
        status = lookup.get(("Status", None, key(c["Project_Status"])))
        grade = lookup.get(("Grade", None, key(c["Grade"]))) if sector in GRADED else c["Grade"]
        typ = lookup.get(("Type", sector, key(c["Sub_Project_Type"]))) if sector in TYPED else c["Sub_Project_Type"]
        out.append((r["_file"], r["_row"], sector, file_date(r["_file"]), c["Project_Name"], c["Sub_Project_Name"], city,
                    district, status, typ, grade, c["Developer"], *[number(c[m]) for m in MEASURES]))
    return out


def test_conformed_rows_equal_row_by_row_rules(spark, sf0001):
    got = Counter(tuple(r) for r in checks.conform_main_sector_rows(spark, sf0001).collect())
    want = Counter(reference_rows(sf0001))
    assert got == want, (list((got - want).items())[:2], list((want - got).items())[:2])


AUDIT = {
    "RETAIL": ("NLA", "Leased_Area", "New_Supply"),
    "OFFICE": ("NLA", "Leased_Area_End_Of_Q", "New_Supply"),
    "HOTEL": ("Total_Supply", "Leased_Rooms", "New_Supply"),
    "SERVICED_APARTMENT": ("Total_Supply", "Leased_Units", "New_Supply"),
    "APARTMENT": ("Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales"),
    "VLTH": ("Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales"),
}
TOTAL_COLUMNS = ("NLA", "Leased_Area", "New_Supply", "Leased_Area_End_Of_Q", "Total_Supply", "Leased_Rooms",
                 "Leased_Units", "Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales")


def test_source_totals_equal_exact_python_sums(spark, sf0001):
    from decimal import Decimal
    groups = {}
    for r in reference_rows(sf0001):
        k = (r[0].split(".")[0], r[2], r[6], r[3])
        g = groups.setdefault(k, {"n": 0, **{m: Decimal(0) for m in TOTAL_COLUMNS}})
        g["n"] += 1
        for i, m in enumerate(MEASURES):
            if m in TOTAL_COLUMNS and r[12 + i] is not None:
                g[m] += Decimal(repr(r[12 + i]))
    want = Counter(k + (g["n"],) + tuple(int(g[m]) if m in AUDIT.get(k[1], ()) else None for m in TOTAL_COLUMNS)
                   for k, g in groups.items())
    got = Counter(tuple(r) for r in checks.source_totals(spark, sf0001).collect())
    assert got == want


def test_gate_equals_python_checks(spark, sf0001):
    rows = pq.read_table(os.path.join(sf0001, "sector_rows.parquet")).to_pylist()
    entries = pq.read_table(os.path.join(sf0001, "dictionary_entries.parquet")).to_pylist()
    known = {(e["domain"], key(e["raw_value"])) for e in entries if e["raw_value"] is not None}
    dups, missing, files = {}, set(), set()
    by_key = {}
    for r in rows:
        stem = r["_file"].split(".")[0]
        files.add(stem)
        data = {k: v for k, v in r.items() if k not in ("_file", "_row")}
        if all(v is None for v in data.values()):
            continue
        by_key.setdefault((r["_file"], r["Sub_Project_Name"]), []).append(r["_row"])
        if data["Project_Name"] is None:
            data["Project_Name"] = data["Sub_Project_Name"]
        for col, domain in (("Project_City_Name", "City"), ("Project_District_Name", "District"), ("Project_Status", "Status")):
            v = clean(data[col])
            v = fold(v) if col in FOLDED else v
            if v is None or (domain, key(v)) not in known:
                missing.add((stem, domain, key(v)))
    for (f, _), rws in by_key.items():
        stem = f.split(".")[0]
        dups[stem] = dups.get(stem, 0) + len(rws) - 1
    n_missing = {}
    for stem, _, _ in missing:
        n_missing[stem] = n_missing.get(stem, 0) + 1
    want = Counter((s, dups.get(s, 0), n_missing.get(s, 0),
                    "accepted" if dups.get(s, 0) == 0 and n_missing.get(s, 0) == 0 else "rejected") for s in files)
    got = Counter(tuple(r) for r in checks.gate_files(spark, sf0001).collect())
    assert got == want


def _accepted_reference(base_dir, spark):
    accepted = {r["File_Name"] for r in checks.gate_files(spark, base_dir).collect() if r["status"] == "accepted"}
    return [r for r in reference_rows(base_dir) if r[0].split(".")[0] in accepted]


def _natural_key(sector, sub, district, city, typ, grade):
    tog = typ if sector.upper() in ("RETAIL", "VLTH") else grade
    return tuple(key(v) for v in (sector, sub, district, city, tog))


def test_park_counts_equal_python_counts(spark, sf0001):
    from tallyfold.jobs import datasets as dataset_jobs
    rows = pq.read_table(os.path.join(sf0001, "park_rows.parquet")).to_pylist()
    want = Counter()
    groups = {}
    for r in rows:
        data = {k: v for k, v in r.items() if k not in ("_file", "_row")}
        if all(v is None for v in data.values()):
            continue
        dk = clean(r["Date_Key"])
        t = None if dk is None else dk.strip().replace(",", "")
        period = int(t[:-2] if t.endswith(".0") else t) if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.0)?", t) else None
        k = (r["_file"].split(".")[0], clean(r["City"]), period)
        groups[k] = groups.get(k, 0) + (1 if clean(r["Sub_Project_Name"]) is not None else 0)
    want = Counter(k + (n,) for k, n in groups.items())
    got = Counter(tuple(r) for r in dataset_jobs.source_counts(spark, sf0001).collect())
    assert got == want
