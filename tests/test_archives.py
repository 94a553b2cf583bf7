"""ZIP archive scan: generated archives and a brute-force reader (all content made up)."""

import csv
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from routewatch.config import MISSING_TOKENS
from routewatch.sources import archives as arc
from routewatch.sources import tables
from tests.conftest import data_dir, rows_of


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text if isinstance(text, bytes) else text.encode("utf-8"))
    return buf.getvalue()


def archive_frame(spark, blobs):
    rows = [(f"lot_{i}.zip", 1, len(b), bytearray(b)) for i, b in enumerate(blobs)]
    return spark.createDataFrame(rows, "path string, release_id long, length long, content binary")


HEAD = "ANMOIS;LSN_SEG;LSN_1;LSN_2;LSN_2_CONT;LSN_PAX;LSN_PEQ;LSN_DRT;LSN_FRP"
MEMBERS = {
    "2024.csv": "\ufeff" + HEAD + ";LSN_COMMENTAIRE\r\n202401;INTL;MÉTROPOLE;URANIE;ASIE;1 000;1 000,5;3;1,2;\"a;b\"\r\n"
                "202402;NA;MÉTROPOLE;URANIE;ASIE;;;;;\"he said \"\"hi\"\"\"\r\n",
    "historique/1995.csv": "LSN_2;ANMOIS;LSN_PAX;LSN_SEG;LSN_1;LSN_2_CONT;LSN_PEQ;LSN_DRT\nRèsand;199502;12;INTL;OUTRE-MER;EUROPE;13;1\n",
    "2019.csv": HEAD + "\n",
    "C.CSV": HEAD + "\n202401;INTL;X;Y;Z;1;1;1;1\n",
    "notes/2019.csv.bak": "ANMOIS\n201901\n",
    "LISEZMOI.txt": "not data",
}


def brute_force(blob, path, columns):
    """Brute-force reader: Python's csv module over every .csv member."""
    out = []
    with zipfile.ZipFile(io.BytesIO(blob)) as z:
        for name in sorted(n for n in z.namelist() if n.endswith(".csv")):
            text = z.read(name).decode("utf-8-sig")
            reader = csv.reader(io.StringIO(text, newline=""), delimiter=";", quotechar='"')
            header = next(reader, [])
            for rec in reader:
                if not rec:
                    continue
                d = dict(zip(header, rec))
                vals = [d.get(c) for c in columns]
                out.append((path, name, *[None if v is None or v in MISSING_TOKENS else v for v in vals]))
    return out


def test_members_align_by_header(spark):
    blob = make_zip(MEMBERS)
    df = arc.scan_archives(archive_frame(spark, [blob]))
    assert df.columns == ["archive_path", "source_file", *HEAD.split(";"), "LSN_COMMENTAIRE"]
    assert rows_of(df.collect()) == rows_of(brute_force(blob, "lot_0.zip", df.columns[2:]))
    got = {r.source_file for r in df.collect()}
    assert got == {"2024.csv", "historique/1995.csv"}
    row = df.where(F.col("ANMOIS") == "202401").first()
    assert row.LSN_COMMENTAIRE == "a;b" and row.LSN_PAX == "1 000"
    quoted = df.where(F.col("ANMOIS") == "202402").first()
    assert quoted.LSN_SEG is None and quoted.LSN_PAX is None and quoted.LSN_COMMENTAIRE == 'he said "hi"'
    old = df.where(F.col("ANMOIS") == "199502").first()
    assert old.LSN_FRP is None and old.LSN_2 == "Rèsand" and old.LSN_PEQ == "13"


def test_header_schema(spark):
    df = arc.header_schema(archive_frame(spark, [make_zip(MEMBERS), make_zip({"2020.csv": HEAD + "\n"})]))
    got = {r.column_name: (r.members, r.archives, r.required) for r in df.collect()}
    assert got["ANMOIS"] == (4, 2, True)
    assert got["LSN_FRP"] == (3, 2, True)
    assert got["LSN_COMMENTAIRE"] == (1, 1, False)


def test_archive_without_csv_member_fails(spark):
    with pytest.raises(Exception, match="no .csv member"):
        arc.scan_archives(archive_frame(spark, [make_zip({"LISEZMOI.txt": "x"})]), ["ANMOIS"]).collect()


def test_missing_required_column_fails(spark):
    blob = make_zip({"2024.csv": "ANMOIS;LSN_SEG\n202401;INTL\n"})
    with pytest.raises(ValueError, match="LSN_1"):
        arc.scan_archives(archive_frame(spark, [blob]))


def test_delivered_archives_match_brute_force(spark):
    archives = tables.route_archives(spark, data_dir("sf0.01"))
    scan = arc.scan_archives(archives)
    expected = []
    for r in archives.select("path", "content").collect():
        expected += brute_force(bytes(r.content), r.path, scan.columns[2:])
    assert rows_of(scan.collect()) == rows_of(expected)


def test_release_revisions_compare_with_the_previous_release(spark):
    from routewatch.operators.releases import release_revisions
    old = make_zip({"2024.csv": HEAD + "\n202401;INTL;MÉTROPOLE;URANIE;ASIE;100;1;1;1\n"
                                       "202402;NAT;MÉTROPOLE;OUTRE-MER;FRANCE;50;1;1;1\n"})
    new = make_zip({"2024.csv": HEAD + "\n202401;INTL;MÉTROPOLE;URANIE;ASIE;150;1;1;1\n"
                                       "202401;INTL;MÉTROPOLE;URANIE;ASIE;10;1;1;1\n",
                    "historique/1999.csv": HEAD + "\n199901;INTL;MÉTROPOLE;URANIE;ASIE;7;1;1;1\n"})
    archives = spark.createDataFrame([("a.zip", 1, len(old), bytearray(old)), ("b.zip", 2, len(new), bytearray(new)),
                                      ("c.zip", 3, len(new), bytearray(new))],
                                     "path string, release_id long, length long, content binary")
    releases = spark.createDataFrame(
        [(1, "r1", "u1", "2025-01-01"), (2, "r2", "u2", "2025-06-01"), (3, "r3", "u3", "2024-01-01")],
        "release_id long, source_label string, source_url string, updated_at string"
    ).withColumn("updated_at", F.to_date("updated_at"))
    got = {(r.year, r.segment_label): tuple(r)[4:] for r in release_revisions(archives, releases).collect()}
    assert got == {
        (2024, "International"): (160.0, 100.0, 60.0, 2, 1),
        (2024, "National"): (None, 50.0, None, None, 1),
        (1999, "International"): (7.0, None, None, 1, None),
    }
    first = release_revisions(archives, releases, release_id=3).collect()
    assert {r.previous_release_id for r in first} == {None}


def test_tiny_chunks_cut_only_between_records(spark):
    lines = [HEAD + ";LSN_COMMENTAIRE"]
    for i in range(200):
        note = f'"multi\nline; ""quoted"" {i}"' if i % 7 == 0 else ("" if i % 3 else f"plain {i}")
        lines.append(f"2024{1 + i % 12:02d};INTL;MÉTROPOLE;DEST {i % 9};ASIE;{i} 000;{i},5;{i};1,2;{note}")
    blob = make_zip({"2024.csv": "\r\n".join(lines) + "\r\n", "2023.csv": "\n".join(lines[:50])})
    df = arc.scan_archives(archive_frame(spark, [blob]), chunk_bytes=64)
    assert rows_of(df.collect()) == rows_of(brute_force(blob, "lot_0.zip", df.columns[2:]))
    assert df.count() == 200 + 49


def test_record_cut():
    assert arc._record_cut(b'a;b\nc;"d\ne"\nf') == len(b'a;b\nc;"d\ne"\n')
    assert arc._record_cut(b'a;"b\nc') == 0
    assert arc._record_cut(b'a;"b""\n"\nc') == len(b'a;"b""\n"\n')


def test_short_rows_are_padded_and_long_rows_fail(spark):
    blob = make_zip({"2024.csv": HEAD + "\n202401;INTL;MÉTROPOLE;URANIE;ASIE;5\n202402;INTL;MÉTROPOLE;URANIE;ASIE;6;1;1;1\n"})
    rows = {r.ANMOIS: r for r in arc.scan_archives(archive_frame(spark, [blob])).collect()}
    assert rows["202401"].LSN_PAX == "5" and rows["202401"].LSN_PEQ is None and rows["202401"].LSN_FRP is None
    assert rows["202402"].LSN_FRP == "1"
    bad = make_zip({"2024.csv": HEAD + "\n202401;INTL;MÉTROPOLE;URANIE;ASIE;5;1;1;1;extra\n"})
    with pytest.raises(Exception, match="fields but the header"):
        arc.scan_archives(archive_frame(spark, [bad])).collect()


def test_header_schema_of_delivered_archives_matches_brute_force(spark):
    archives = tables.route_archives(spark, data_dir("sf0.1"))
    members, holders = {}, {}
    for r in archives.select("path", "content").collect():
        with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as z:
            for name in z.namelist():
                if not name.endswith(".csv"):
                    continue
                first = z.open(name).readline().decode("utf-8-sig").rstrip("\r\n")
                for col in set(next(csv.reader([first], delimiter=";"))) if first else ():
                    members[col] = members.get(col, 0) + 1
                    holders.setdefault(col, set()).add(r.path)
    got = {r.column_name: (r.members, r.archives) for r in arc.header_schema(archives).collect()}
    assert got == {c: (members[c], len(holders[c])) for c in members}
