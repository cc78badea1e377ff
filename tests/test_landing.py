"""Files in folders against the same lines as a table; all file contents are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from wattline.__main__ import main
from wattline.functions.labels import measure_label, month_label
from wattline.sources import exports, irradiance, landing

HEADER = "Point;Grandeur;Unité;Date de début;Heure;Date de fin;Heure;État;Pas;Valeur"
ROWS = [f"p;q;kWh;0{d}.03.2024;0{h}:15:00;x;y;mesuré;15;{d},{h}" for d in (1, 2) for h in (3, 4)]


def as_rows(df):
    return sorted(map(tuple, df.collect()))


def test_export_files_of_both_encodings(spark, tmp_path):
    text = "\r\n".join([HEADER, *ROWS, ""])
    contents = {"a b.csv": text.encode("latin-1"), "bom.csv": text.encode("utf-8-sig"), "plain.CSV": text.encode(), "open.csv": b"one\n\ntwo", "blank.csv": b"x\n\n", "empty.csv": b""}
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / "a b.csv").write_bytes(b"not directly in the folder")
    lines = [x + "\r" for x in [HEADER, *ROWS]]
    want = {"a b.csv": lines, "bom.csv": lines, "plain.CSV": lines, "open.csv": ["one", "", "two"], "blank.csv": ["x", ""]}
    found = landing.export_file_lines(spark, str(tmp_path))
    assert as_rows(found) == sorted((n, i, x) for n, own in want.items() for i, x in enumerate(own, 1))

    picked = spark.createDataFrame([("s1", "injection", "a b.csv", True), ("s2", "injection", "bom.csv", True)], "site_id string, measure string, file_name string, found boolean")
    clean = exports.clean_readings(exports.read_load_curves(found, picked))
    got = as_rows(clean.select("site_id", "ts", "kwh"))
    assert got == sorted((s, dt.datetime(2024, 3, d, h, 15), d + h / 10) for s in ("s1", "s2") for d in (1, 2) for h in (3, 4))


def test_landed_folders_become_tables(spark, tmp_path):
    (tmp_path / "sun" / "007").mkdir(parents=True)
    (tmp_path / "sun" / "007" / "hourly.csv").write_text("Latitude: 46\n\ntime,T2m,G(i)\n20240301:1010,4.5,250.0\n")
    (tmp_path / "meters").mkdir()
    (tmp_path / "meters" / "x.csv").write_text("a\nb\n")
    data = str(tmp_path / "tables")
    assert main(["land", "--data", data, "--exports", str(tmp_path / "meters"), "--irradiance", str(tmp_path / "sun")]) == 0
    assert as_rows(spark.read.parquet(f"{data}/meter_export_lines.parquet")) == [("x.csv", 1, "a"), ("x.csv", 2, "b")]
    read = irradiance.read_irradiance(spark.read.parquet(f"{data}/irradiance_lines.parquet"))
    assert as_rows(read) == [("007", "007/hourly.csv", 4, "20240301:1010", "250.0")]


def test_labels(spark):
    rows = spark.createDataFrame([("injection", 2), ("other", 12), (None, 13), ("production", None)], "measure string, month int")
    found = rows.select(measure_label(F.col("measure")), month_label(F.col("month"))).collect()
    assert list(map(tuple, found)) == [("Injection réseau", "Fév"), ("other", "Déc"), (None, None), ("Production", None)]
