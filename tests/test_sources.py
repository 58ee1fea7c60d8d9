import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from landverdict.sources.csv import normalise_header, read_cp1252_csv, read_register_csv
from landverdict.sources.deliveries import GrowingTable, filled_columns, load_recognised, load_text, recognised_files
from landverdict.sources.point_files import read_points


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_register_csv_headers_and_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up register rows for the test; the third line has one field too many
    _write(folder, "a.csv", 'Nº Processo,"Área (ha)",UF\n1,"1.234,56",MT\n2,"12,5",MT,extra\n3,,MS\n'.encode("utf-8"))
    df = read_register_csv(spark, folder)
    assert df.columns == ["no_processo", "area_ha", "uf"]
    assert sorted(r.no_processo for r in df.collect()) == ["1", "3"]
    assert normalise_header(" Situação do Cadastro ") == "situacao_do_cadastro"


def test_cp1252_semicolon_file_pads_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up list rows; 0x93/0x94 are Windows-1252 curly quotes, the last line is short
    _write(folder, "list.csv", b"ID;EMPREGADOR;ESTABELECIMENTO\n1;JOS\xc9 \x93SILVA\x94;FAZENDA X\n2;ANA\n")
    rows = sorted(read_cp1252_csv(spark, folder).collect())
    assert rows[0].empregador == "JOSÉ “SILVA”"
    assert rows[1].empregador == "ANA" and rows[1].estabelecimento is None


def test_points_of_uploaded_files(spark):
    many = "\ufeffLatitude;Longitude;nome\r\n" + "".join(f"-9,{i:04};-55,5;x\r\n" for i in range(2000)) + "\r\nx;y;z\r\n95;10;far\r\n"
    files = [
        (1, 'property_alias,coords\nA,"(-9.5, -55.1)"\n,[-9.6; -55.2]\nC,junk\nD,-1.5\n'),
        (2, many), (3, None), (4, ""), (5, "only,a,header"), (6, "a,b\n1,2\n"),
    ]
    table = spark.createDataFrame(files, "file_id long, content string")
    found = read_points(table).collect()
    assert sorted((r.reference_id, r.lat, r.lon) for r in found if r.file_id == 1) == [("1:2", -9.6, -55.2), ("A", -9.5, -55.1)]
    assert sorted(round(-r.lat * 10_000) for r in found if r.file_id == 2) == list(range(90_000, 92_000))
    assert {r.file_id for r in found} == {1, 2} and len({r.point_key for r in found}) == len(found)
    assert read_points(table, max_rows=3).where("file_id = 2").count() == 3


def test_points_of_files_with_many_columns(spark):
    names, values = [f"c{k}" for k in range(40)], ['"a, ""b; """', *"1" * 39]
    head, row = ",".join(names), ",".join(values)
    files = [
        (1, f'{head},lat,lon,property_alias\n{row},-10.5,-50.25,"Farm ""A"", north"\n{row},,-50,x'),
        (2, ";".join([*names, "coords"]) + "\n" + ";".join([*values, ' "-11.5; -51.5" '])),
    ]
    found = {r.file_id: (r.reference_id, r.lat, r.lon) for r in read_points(spark.createDataFrame(files, "file_id long, content string")).collect()}
    assert found == {1: ('Farm "A", north', -10.5, -50.25), 2: ("2:1", -11.5, -51.5)}


def test_points_keep_names_and_lines_as_given(spark):
    text = 'x;property_alias;GRAU_LAT,LATITUDE;Log\n;" A ";-1,5;2\n \t\n;;91;2\n;  ;1.5f;2\n;B;-.5;+2.\n'
    found = read_points(spark.createDataFrame([(1, text)], "file_id long, content string")).collect()
    assert [(r.line, r.alias, r.lat, r.lon) for r in found] == [(1, " A ", -1.5, 2.0), (4, "B", -0.5, 2.0)]


def test_text_load_skips_loaded_content(spark):
    incoming = tempfile.mkdtemp(prefix="incoming-")
    table = GrowingTable(spark, os.path.join(tempfile.mkdtemp(prefix="landed-"), "table"))
    _write(incoming, "f1.csv", b"k,v\n1,a\n2,b\n")
    _write(incoming, "f1_twin.csv", b"k,v\n1,a\n2,b\n")  # the same bytes twice in one delivery
    load_text(spark, incoming, table)
    assert table.read().count() == 2
    _write(incoming, "f2.csv", b"k,v\n3,c\n")
    _write(incoming, "f1_copy.csv", b"k,v\n1,a\n2,b\n")
    load_text(spark, incoming, table)
    load_text(spark, incoming, table)
    assert sorted(r.k for r in table.read().collect()) == ["1", "2", "3"] and len(table.versions()) == 2
    assert table.read().filter(F.col("source_filename").isNull() | F.col("ingested_at").isNull()).count() == 0


def test_text_load_keeps_values_and_skips_broken_lines(spark):
    incoming = tempfile.mkdtemp(prefix="incoming-")
    # made-up rows: a quoted line break, doubled quotes, blanks at the ends, a short line, and lines with one and two fields too many
    rows = b'ID;NAME;NOTE\n1;" Jos\xe9 ""\x93x\x94""; ";"two\nlines"\n2\n3;"a;b"\n4;a;b;\n5;a;b;;"c"\n6;;"\\"\n'
    _write(incoming, "list", rows)
    table = GrowingTable(spark, os.path.join(tempfile.mkdtemp(prefix="landed-"), "table"))
    load_text(spark, incoming, table, ";", "windows-1252")
    found = sorted(tuple(r) for r in table.read().select("id", "name", "note").collect())
    assert found == [("1", ' José "“x”"; ', "two\nlines"), ("2", None, None), ("3", "a;b", None), ("6", None, "\\")]
    figures = {r.column_name: (r.rows, r.filled, r.characters) for r in filled_columns(table.read()).collect()}
    assert figures == {"id": (4, 4, 4), "name": (4, 2, 16), "note": (4, 2, 10)}


def test_recognised_files_go_to_their_table_once(spark):
    incoming, root = tempfile.mkdtemp(prefix="incoming-"), tempfile.mkdtemp(prefix="landed-")
    tables = {"crossings": GrowingTable(spark, f"{root}/crossings"), "alerts": GrowingTable(spark, f"{root}/alerts")}
    files = {
        "a1": pa.table({"AlertId": [1, 2, 2], "Geometry": ["x", "y", "y"]}), "a2": pa.table({"alerta_id": ["3"], "geom": ["z"]}),
        "c1": pa.table({"alertid": ["1"], "geom": ["x"], "cod_sigef": ["P"]}), "other": pa.table({"alertid": ["1"], "area": [2.5]}),
        "nothing": pa.table({"alertid": pa.array([], pa.string()), "geom": pa.array([], pa.string())}),
    }
    for name, rows in files.items():
        for copy in ("", " copy"):  # a blank in the name, as people leave it
            pq.write_table(rows, f"{incoming}/{name}{copy}.parquet")
    _write(incoming, "letter.txt", b"no table at all")
    found = recognised_files(spark, incoming)
    targets = {r.source_filename.split(".")[0]: r.target for r in found.collect() if "copy" not in r.source_filename}
    assert targets == {"a1": "alerts", "a2": "alerts", "c1": "crossings", "other": None, "nothing": "alerts", "letter": None}
    os.makedirs(f"{root}/alerts/v=000001")  # left behind by a load that was stopped half-way
    for _ in range(2):
        load_recognised(found, tables)
        assert tables["crossings"].read().count() == 1
        assert sorted((r.alertid or r.alerta_id, r.geometry or r.geom) for r in tables["alerts"].read().collect()) == [("1", "x"), ("2", "y"), ("2", "y"), ("3", "z")]
