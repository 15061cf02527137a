"""Operators on small, hand-made tables (odd rows included): duplicates, gates, dictionaries,
keys, versions, patches, news and reconciliation."""

import datetime

from pyspark.sql import functions as F

from tallyfold.functions import match_key
from tallyfold.operators import audit, dimensions, quality
from tallyfold.operators.dictionaries import Dictionary
from tallyfold.operators.versions import latest_version
from tallyfold.plans.corrections import apply_patches
from tallyfold.plans.main_sector import MainSectorBatch
from tallyfold.plans.specs import SECTOR_COLUMNS

TS = "2023-10-02 09:00:00"


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_find_duplicates_keeps_all_but_last(spark):
    df = spark.createDataFrame([("f", 1, "A"), ("f", 2, "B"), ("f", 3, "A"), ("f", 4, "A"),
                                ("f", 5, None), ("f", 6, None), ("g", 1, "A")], "_file string, _row long, k string")
    out = quality.find_duplicates(df, "k")
    assert rows_of(out, "_file", "_row") == [("f", 1), ("f", 3), ("f", 5)]


def test_gate_judges_each_file_alone(spark):
    files = spark.createDataFrame([("bad",), ("good",)], "File_Name string")
    dups = spark.createDataFrame([("bad",)], "File_Name string")
    missing = spark.createDataFrame([], "File_Name string")
    g = quality.gate(files, {"n_duplicates": dups, "n_missing": missing})
    assert rows_of(g, "File_Name", "status") == [("bad", "rejected"), ("good", "accepted")]


def _entries(spark, rows):
    return spark.createDataFrame(rows, "entry_id long, domain string, sector string, raw_value string, cleaned_value string")


def test_dictionary_first_or_last_entry_wins_and_rows_never_multiply(spark):
    d = Dictionary(_entries(spark, [(1, "City", None, "x", "P"), (2, "City", None, "X ", "Q"), (3, "City", None, None, "Z")]))
    rows = spark.createDataFrame([(1, " x"), (2, "y"), (3, None)], "_row int, c string")
    first = d.lookup(rows, "c", "City", matched_flag="ok")
    last = d.lookup(rows, "c", "City", last_wins=True)
    assert rows_of(first, "_row", "c", "ok") == [(1, "P", True), (2, None, False), (3, None, False)]
    assert rows_of(last, "_row", "c") == [(1, "Q"), (2, None), (3, None)]


def test_passthrough_keeps_unmatched_values(spark):
    d = Dictionary(_entries(spark, [(1, "District", None, "ba dinh", "ba dinh"), (2, "District", None, "Ba Dinh", "BA DINH")]))
    rows = spark.createDataFrame([(1, "ba dinh"), (2, "other place"), (3, None)], "_row int, District string")
    out = d.passthrough(rows, "District", "District")
    assert rows_of(out, "_row", "District") == [(1, "Ba Dinh"), (2, "Other Place"), (3, None)]


def test_attach_keys_null_equals_null_and_highest_key_wins(spark):
    dim = spark.createDataFrame([(10, "a", None), (11, "b", "x"), (15, "a", None)], "Project_Key long, n string, g string")
    members = dimensions.highest_key_per_member(dim, [match_key(F.col("n")), match_key(F.col("g"))], ["k1", "k2"])
    rows = spark.createDataFrame([(1, "A ", None), (2, "b", "X"), (3, "c", None)], "_row int, n string, g string")
    out = dimensions.attach_keys(rows, [match_key(F.col("n")), match_key(F.col("g"))], members, ["k1", "k2"])
    assert rows_of(out, "_row", "Project_Key") == [(1, 15), (2, 11), (3, None)]


def test_surrogate_keys_are_stable_across_partition_counts(spark):
    members = spark.createDataFrame([(f"f{i % 3}", i) for i in range(50)], "_file string, _row long")
    a = dimensions.assign_surrogate_keys(members, ["_file", "_row"], 100, partitions=1)
    b = dimensions.assign_surrogate_keys(members.repartition(7), ["_file", "_row"], 100, partitions=5)
    ka, kb = rows_of(a, "_file", "_row", "Project_Key"), rows_of(b, "_file", "_row", "Project_Key")
    assert ka == kb
    keys = sorted(k for _, _, k in ka)
    assert keys == list(range(101, 151))


def test_resolve_key_chains_follows_chains(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (7, 8)], "old_key long, new_key long")
    out = dimensions.resolve_key_chains(pairs)
    assert rows_of(out, "old_key", "final_key") == [(1, 4), (2, 4), (3, 4), (7, 8)]


def test_latest_version_keeps_only_the_newest_import(spark):
    facts = spark.createDataFrame(
        [("F", datetime.datetime(2023, 1, 1), 1), ("F", datetime.datetime(2023, 1, 1), 2), ("F", datetime.datetime(2023, 1, 1), 3),
         ("F", datetime.datetime(2023, 2, 1), 4), ("F", datetime.datetime(2023, 2, 1), 5)],
        "File_Name string, Import_Date timestamp_ntz, id int")
    assert rows_of(latest_version(facts), "id") == [(4,), (5,)]


def test_apply_patch_null_keeps_zero_and_value_win(spark):
    from tallyfold.plans.corrections import FACT_COLUMNS
    from tallyfold.plans.specs import PATCHABLE_MEASURES
    base = {c: None for c in FACT_COLUMNS}
    rows = []
    for key in (1, 2, 3):
        r = dict(base, Project_Key=key, Sector="OFFICE", Date_Key=20230331, NLA=10.0, File_Name="F",
                 Import_Date=datetime.datetime(2023, 1, 1))
        rows.append(tuple(r[c] for c in FACT_COLUMNS))
    schema = ", ".join(f"{c} {'long' if c == 'Project_Key' else 'int' if c == 'Date_Key' else 'double' if c in PATCHABLE_MEASURES or c in ('GFA', 'Vacant_Area', 'Avg_Gross_Rent', 'Occupancy', 'Avg_Rent', 'Primary_Price') else 'timestamp_ntz' if c in ('File_Date', 'Import_Date') else 'string'}" for c in FACT_COLUMNS)
    current = spark.createDataFrame(rows, schema)
    patch = spark.createDataFrame([("p", 1, "OFFICE", 1, 20230331, None), ("p", 2, "OFFICE", 2, 20230331, "0"),
                                   ("p", 3, "OFFICE", 3, 20230331, "7")],
                                  "_file string, _row long, Sector string, Project_Key long, _period int, NLA string")
    for m in PATCHABLE_MEASURES:
        if m != "NLA":
            patch = patch.withColumn(m, F.lit(None).cast("string"))
    out = apply_patches(current, patch, TS)
    assert rows_of(out, "Project_Key", "NLA") == [(1, 10.0), (2, 0.0), (3, 7.0)]


def test_reconcile_finds_only_the_planted_difference(spark):
    keys = "File_Name string, Sector string, Project_City_Name string, Date_Key int, Num_Record long"
    from tallyfold.plans.specs import AUDIT_COLUMNS
    schema = keys + "".join(f", {m} long" for m in AUDIT_COLUMNS)
    base = ("F", "OFFICE", None, 20230331, 3) + tuple([5] * len(AUDIT_COLUMNS))
    changed = base[:5] + (6,) + base[6:]
    src = spark.createDataFrame([base], schema)
    sto = spark.createDataFrame([changed], schema)
    out = audit.reconcile_cells(src, sto)
    assert rows_of(out, "column_name", "source_value", "stored_value") == [("NLA", 5, 6)]
    assert audit.reconcile_cells(src, src).count() == 0


def test_each_measure_takes_its_last_patch_value(spark):
    """Two patches of one project and period: each measure takes the last value that a patch names."""
    from tallyfold.plans.corrections import apply_patches
    from tallyfold.plans.specs import PATCHABLE_MEASURES
    from tallyfold.plans import corrections
    text = ", ".join(f"{m} string" for m in PATCHABLE_MEASURES)
    values = lambda **given: tuple(given.get(m) for m in PATCHABLE_MEASURES)
    patches = spark.createDataFrame([("OFFICE", 1, 20230331, "a", 1, *values(NLA="5", New_Supply="9")),
                                     ("OFFICE", 1, 20230331, "b", 1, *values(New_Supply="0"))],
                                    f"Sector string, Project_Key long, _period int, _file string, _row long, {text}")
    stored = {"Sector": "OFFICE", "Project_Key": 1, "Date_Key": 20230331, "File_Name": "f", "NLA": 1.0, "New_Supply": 2.0, "GFA": 3.0}
    keys = {"Project_Key": "long", "Date_Key": "int"}
    schema = ", ".join(f"{c} {keys.get(c) or ('double' if isinstance(stored.get(c), float) else 'string')}" for c in corrections.FACT_COLUMNS)
    current = spark.createDataFrame([tuple(stored.get(c) for c in corrections.FACT_COLUMNS)], schema)
    row = apply_patches(current, patches, "2023-07-01 00:00:00").first()
    assert (row.NLA, row.New_Supply, row.GFA) == (5.0, 0.0, 3.0)


def test_only_rows_of_accepted_files_are_cleaned_whole(spark):
    names = ["_file", "_row", *SECTOR_COLUMNS]
    # Made-up submission rows: the second file names an unknown city, the third repeats a project.
    good = {"_row": 1, "Sub_Project_Name": " tower  a", "Project_City_Name": "ha noi", "Project_District_Name": "ba dinh",
            "Project_Status": "done", "Developer": "tháp  đôi"}
    cells = [good | {"_file": "APT_HAN_20230331.csv"}, good | {"_file": "APT_HUE_20230331.csv", "Project_City_Name": "atlantis"},
             good | {"_file": "APT_DAD_20230331.csv"}, good | {"_file": "APT_DAD_20230331.csv", "_row": 2}]
    rows = spark.createDataFrame([tuple(c.get(n) for n in names) for c in cells],
                                 ", ".join(f"{n} {'long' if n == '_row' else 'string'}" for n in names))
    entries = _entries(spark, [(1, "City", None, "ha noi", "Ha Noi"), (2, "District", None, "ba dinh", "Ba Dinh"),
                               (3, "Status", None, "done", "Completed")])
    for reused in (False, True):
        batch = MainSectorBatch(rows, entries, reused=reused)
        completed, seen = batch.completed, []
        batch.completed = lambda checked: seen.append(checked) or completed(checked)
        assert rows_of(batch.accepted_looked(), "_file", "Sub_Project_Name", "Developer") == [("APT_HAN_20230331.csv", "Tower A", "Thap Doi")]
        assert [[tuple(r) for r in s.select("_file", "Developer").collect()] for s in seen] == [[("APT_HAN_20230331.csv", "tháp  đôi")]]


def test_work_per_value_gives_what_work_per_row_gives(spark):
    from tallyfold.operators.cleaning import per_value
    rows = spark.createDataFrame([(1, "a", None), (2, None, None), (3, "a", None), (4, "a", "b"), (5, "", "b")], "id int, x string, y string")
    seen = []
    work = lambda df: seen.append(df.count()) or df.withColumn("z", F.concat_ws("-", "x", "y")).withColumn("x", F.upper("x"))
    assert rows_of(per_value(rows, ["x", "y"], work), "id", "x", "y", "z") == rows_of(work(rows), "id", "x", "y", "z")
    assert seen == [4, 5]
