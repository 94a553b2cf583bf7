"""Loose yearly CSV files streamed from the executors and aligned by header (files made up here)."""

import os

import pytest

from routewatch.sources import yearly_files
from routewatch.sources.archives import CHUNK_SCHEMA
from routewatch.sources.yearly_files import read_yearly_files
from tests.conftest import rows_of

HEAD = "ANMOIS;LSN_SEG;LSN_1;LSN_2;LSN_2_CONT;LSN_PAX;LSN_PEQ;LSN_DRT;LSN_FRP"


def write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_files_align_by_header(spark, scratch):
    write(scratch, "2024.csv", "\ufeff" + HEAD + ";LSN_COMMENTAIRE\r\n202401;INTL;MÉTROPOLE;URANIE;ASIE;1 000;1,5;3;2;\"a;b\"\r\n")
    write(scratch, "historique/1995.csv", "LSN_2;ANMOIS;LSN_PAX;LSN_SEG;LSN_1;LSN_2_CONT;LSN_PEQ;LSN_DRT\nRèsand;199502;NA;INTL;OUTRE-MER;EUROPE;;1\n")
    write(scratch, "C.CSV", HEAD + "\n202401;INTL;X;Y;Z;1;1;1;1\n")
    write(scratch, "notes/2019.csv.bak", "ANMOIS\n201901\n")
    df = read_yearly_files(spark, scratch)
    assert df.columns == ["source_file", *HEAD.split(";"), "LSN_COMMENTAIRE"]
    assert rows_of(df.collect()) == rows_of([
        ("2024.csv", "202401", "INTL", "MÉTROPOLE", "URANIE", "ASIE", "1 000", "1,5", "3", "2", "a;b"),
        ("historique/1995.csv", "199502", "INTL", "OUTRE-MER", "Rèsand", "EUROPE", None, None, "1", None, None),
    ])


def test_missing_required_column(spark, scratch):
    write(scratch, "2024.csv", "ANMOIS;LSN_SEG\n202401;INTL\n")
    with pytest.raises(ValueError, match="LSN_PAX"):
        read_yearly_files(spark, scratch)


def test_quoted_line_breaks_blank_first_lines_and_long_rows(spark, scratch):
    head = "ANMOIS;LSN_SEG;LSN_1;LSN_2;LSN_2_CONT;LSN_PAX;LSN_PEQ;LSN_DRT;LSN_FRP"
    write(scratch, "a/2024.csv", "\n\n" + head + ";NOTE\n202401;INTL;X;Y;Z;1;1;1;1;\"two\nlines\"\n202402;INTL;5\" pipe;Y;Z;1;1;1;1;b\n")
    rows = read_yearly_files(spark, f"{scratch}/a").orderBy("ANMOIS").collect()
    assert [(r.ANMOIS, r.LSN_1, r.NOTE) for r in rows] == [("202401", "X", "two\nlines"), ("202402", '5" pipe', "b")]
    write(scratch, "b/2024.csv", head + "\n202401;INTL;X;Y;Z;1;1;1;1;extra\n")
    with pytest.raises(Exception, match="10 fields"):
        read_yearly_files(spark, f"{scratch}/b").collect()


def test_files_are_streamed_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(yearly_files, "CHUNK_BYTES", 4096)
    lines = [f'{2000 + n % 20}01;INTL;X;"place\n{n}";Z;{n};1;1;1' for n in range(5000)]
    write(scratch, "a b/2024.csv", HEAD + "\n" + "\n".join(lines) + "\n")
    files = yearly_files.yearly_files(spark, scratch)
    assert files.columns == ["path", "source_file"]  # no task gets the bytes of a file as one value
    pieces = files.mapInArrow(yearly_files._pieces, CHUNK_SCHEMA).selectExpr("max(length(body)) as size", "count(*) as n").first()
    assert pieces.size < 3 * 4096 and pieces.n > 20
    rows = read_yearly_files(spark, scratch).select("source_file", "LSN_2", "LSN_PAX").collect()
    assert sorted(tuple(r) for r in rows) == sorted(("a b/2024.csv", f"place\n{n}", str(n)) for n in range(5000))
