"""Tests for CSV, workbook, Parquet and database sources. Broken files and names are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.support.comparing import collect_sorted_rows
from tests.support.shop import make_arrow_table
from tests.support.workbooks import SharedString, write_workbook
from trastienda.errors import InputError
from trastienda.plans.staging.ingest import ingest_till_exports
from trastienda.plans.staging.sales import stage_sales
from trastienda.queries import QUERIES
from trastienda.schemas.model import ID, TEXT, Field, Table
from trastienda.schemas.raw import (
    CUSTOMER_SHEET,
    PRODUCT_MASTER,
    PURCHASE_EXPORT,
    POS_EXPORT,
)
from trastienda.schemas.staged import STAGED_SALE_LINES, STAGED_TICKETS
from trastienda.sources import parquet_files
from trastienda.sources.csv_files import read_csv, write_csv
from trastienda.sources.parquet_files import group_by_layout, read_new_files
from trastienda.sources.raw_inputs import read_raw
from trastienda.sources.tables import Tables

NOTES = Table(
    "notes", Field("seq", ID, optional=True), Field("n", ID), Field("text", TEXT)
)

SHEET_HEADER = [
    "Nombre",
    "apellido",
    "dni",
    "email",
    "fecha_nacimiento",
    "localidad_id",
    "genero",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
        '""',
        "#x",
        "\x00",
        "😀,ñ",
        "\\N",
    ]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (text, index, timestamp, Decimal("-0.01"), text)
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "a string, n int, t timestamp_ntz, d decimal(38,2), z string"
    )
    assert write_csv(df, str(tmp_path)) == len(rows)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_write_csv_overwrites_only_previous_exports(spark, tmp_path):
    write_csv(spark.range(9, numPartitions=3), str(tmp_path))
    write_csv(spark.range(1), str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), spark.range(1).schema)
    ) == [(0,)]

    (tmp_path / "accounts.txt").write_text("keep me")
    with pytest.raises(InputError, match="accounts.txt"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "accounts.txt").exists()


def test_read_csv_rejects_partially_written_directory(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("id\n1\n")
    with pytest.raises(InputError):
        read_csv(spark, str(tmp_path), spark.range(1).schema)


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "1 [copia] 100%.csv").write_bytes(
        '\ufeffN,Text\r\n1,"a\nb"\r\n2.0,\r\n'.encode()
    )
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress('text,other,n\n" ""ñ"" ",x,3\n'.encode())
    )
    rows = collect_sorted_rows(
        read_raw(spark, str(tmp_path), NOTES).rows, *NOTES.columns
    )
    assert rows == [(1, 1, "a\nb"), (2, 2, None), (3, 3, ' "ñ" ')]


@pytest.fixture
def small_splits(configure, thin_slices) -> None:
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("last_text", ["plain", "two\nlines"])
def test_large_csv_file_is_split_across_tasks(spark, tmp_path, small_splits, last_text):
    notes = [(n, n, last_text if n == 500 else "a,b") for n in range(1, 501)]
    path = tmp_path / "notes.csv"
    path.write_text("n,text\n" + "".join(f'{n},"{text}"\n' for _, n, text in notes))
    source = read_raw(spark, str(path), NOTES)
    assert collect_sorted_rows(source.rows, *NOTES.columns) == notes
    schemas = (
        pq.read_schema(uri.removeprefix("file://"))
        for uri in source.unreadable.inputFiles()
    )
    parse_task_count = sum("cells" in schema.names for schema in schemas)
    assert parse_task_count > 1


def test_split_csv_read_matches_whole_file_read(spark, tmp_path, request):
    records = [
        *(
            '1,"a\n\nb"',
            '2,"""\n"",\n"',
            "3,",
            '4,""',
            "",
            '5,"\n6,looks like a row\n"',
        ),
        *('7,"a\nb",ragged', 'x,"un\nreadable"', '8,"' + "long\n" * 170 + '"', "9, ñ "),
    ]
    text = "\n".join(["\ufeffn,text", *records])
    (tmp_path / "1.csv").write_bytes(f'{text}\n10,"a\r\nb"'.encode())
    (tmp_path / "2.csv").write_bytes(f"{text}\n".replace("\n", "\r\n").encode())
    (tmp_path / "3.csv").write_bytes(text.replace("3,", '3,5" nails').encode())
    unsplit = read_raw(spark, str(tmp_path), NOTES)
    expected = collect_sorted_rows(unsplit.rows), collect_sorted_rows(
        unsplit.unreadable, "seq", "reason", "cells"
    )
    request.getfixturevalue("small_splits")
    split = read_raw(spark, str(tmp_path), NOTES)
    assert (
        collect_sorted_rows(split.rows),
        collect_sorted_rows(split.unreadable, "seq", "reason", "cells"),
    ) == expected
    assert [len(rows) for rows in expected] == [22, 6]


def test_malformed_csv_rows_are_quarantined(spark, tmp_path):
    (tmp_path / "notes.csv").write_text(
        "seq,n,text\n1,7,ok\n2,3.5,x\n3,1\n4,1,a,b\n,1,a\n"
    )
    source = read_raw(spark, str(tmp_path), NOTES)
    assert collect_sorted_rows(source.rows, *NOTES.columns) == [(1, 7, "ok")]
    assert collect_sorted_rows(source.unreadable, "reason", "cells") == [
        ("missing:seq", '{"n":"1","text":"a"}'),
        ("ragged_row", "3,1"),
        ("ragged_row", "4,1,a,b"),
        ("unreadable:n", '{"seq":"2","n":"3.5","text":"x"}'),
    ]


def test_missing_input_or_required_column_raises(spark, tmp_path):
    with pytest.raises(InputError, match="doesn't exist"):
        read_raw(spark, str(tmp_path / "notes.csv"), NOTES)
    (tmp_path / "good.csv").write_text("n,text\n1,a\n")
    (tmp_path / "short.csv").write_text("n\n1\n")
    with pytest.raises(InputError, match="short.csv lacks the required columns text"):
        read_raw(spark, str(tmp_path), NOTES)


@pytest.mark.parametrize("content", ["", "1,a\n"])
def test_csv_without_header_raises(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("n,text\n1,a\n")
    (tmp_path / "cut.csv").write_text(content)
    with pytest.raises(InputError, match="cut.csv has no header"):
        read_raw(spark, str(tmp_path), NOTES)


def test_queries_reject_input_with_malformed_rows(spark, tmp_path):
    (tmp_path / "clientes_raw.csv").write_text(",".join(SHEET_HEADER) + "\nAna,Paz\n")
    with pytest.raises(InputError, match="1 rows of clientes_raw"):
        Tables(spark, str(tmp_path)).read(CUSTOMER_SHEET)


def test_quality_checks_report_malformed_rows(spark, shop):
    data_dir = Path(shop(compras_raw=None))
    header = ",".join(PURCHASE_EXPORT.without("seq").columns)
    lines = [
        f"1,1,2025-01-01,Recibido,A,{quantity},4" for quantity in ("1", "dos", "0")
    ]
    (data_dir / "compras_raw.csv").write_text("\n".join([header, *lines]))

    def run_query(query_name: str, *columns: str) -> list[tuple]:
        findings_df = QUERIES[query_name](spark, str(data_dir))
        return collect_sorted_rows(
            findings_df.filter("table_name = 'compras_raw'"), *columns
        )

    parse_error = ("unreadable:cantidad", 2)
    assert run_query("rejected_lines", "reason", "seq") == [
        ("quantity", 3),
        parse_error,
    ]
    assert run_query("stage_counts", "rows_in", "rule_failures", "lines_out") == [
        (3, 2, 1)
    ]
    assert run_query("check_value_rules", "column_name", "row_key") == [
        ("cantidad", 3),
        parse_error,
    ]
    assert run_query("check_required_values", "column_name", "row_key") == [parse_error]
    assert run_query("check_column_limits", "column_name", "seq") == [parse_error]


def test_parquet_without_seq_is_numbered_in_file_order(spark, tmp_path):
    path = str(tmp_path / "notes")
    notes_df = spark.range(1, 31, numPartitions=3).selectExpr(
        "int(id) AS N", "'a' AS text"
    )
    notes_df.write.parquet(path)
    assert collect_sorted_rows(read_raw(spark, path, NOTES).rows, "seq", "n") == [
        (n, n) for n in range(1, 31)
    ]


@pytest.mark.parametrize("full_name", ["a.parquet", "z.parquet"])
def test_parquet_schemas_are_resolved_per_file(staging, tmp_path, full_name):
    lines = make_arrow_table(
        POS_EXPORT, [{"promocion_id": 1}, {"canal": None}, {"ticket_nro": 501}]
    )
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    pq.write_table(lines[:2], input_dir / full_name)
    pq.write_table(
        lines[2:].drop_columns(["canal", "promocion_id"]), input_dir / "narrow.parquet"
    )
    assert stage_sales(str(input_dir), staging) == {
        "headers": 2,
        "lines": 2,
        "rejected": 1,
    }
    assert collect_sorted_rows(
        staging.read(STAGED_SALE_LINES), "seq", "promotion_id"
    ) == [(1, 1), (3, None)]
    assert collect_sorted_rows(staging.read(STAGED_TICKETS), "channel") == [
        (None,),
        ("Web",),
    ]

    pq.write_table(lines.drop_columns("subtotal"), input_dir / "short.parquet")
    with pytest.raises(
        InputError, match="short.parquet lacks the required columns subtotal"
    ):
        stage_sales(str(input_dir), staging)


def test_parquet_read_handles_column_aliases_and_missing_seq(spark, tmp_path):
    customers = make_arrow_table(
        CUSTOMER_SHEET, [{"seq": 9, "id_localidad": 5}, {"id_localidad": 6}]
    )
    pq.write_table(customers[:1], tmp_path / "1.parquet")
    aliased = customers[1:].rename_columns({"id_localidad": "Localidad_ID"})
    pq.write_table(aliased.drop_columns(["seq", "fecha_alta"]), tmp_path / "2.parquet")
    df = read_raw(spark, str(tmp_path), CUSTOMER_SHEET).rows
    expected = [(1, 5, []), (2, 6, ["seq", "fecha_alta"])]
    assert collect_sorted_rows(df, "seq", "id_localidad", "absent_columns") == expected


@pytest.mark.parametrize("way", ["alone", "in a folder", "in a stream"])
def test_parquet_read_is_independent_of_sibling_files(spark, tmp_path, way):
    def write_and_read(table, arrow_table: pa.Table):
        input_dir = tmp_path / table.name
        input_dir.mkdir()
        pq.write_table(arrow_table, input_dir / "odd [1] 100%.parquet")
        if way != "alone":
            pq.write_table(
                make_arrow_table(table, [{"seq": 2}]), input_dir / "full.parquet"
            )
        if way == "in a stream":
            return read_new_files(
                spark, [path.as_uri() for path in input_dir.iterdir()], table, 0
            )
        return read_raw(spark, str(input_dir), table).rows

    with pytest.raises(InputError, match="odd.* lacks the required columns activo"):
        write_and_read(
            PRODUCT_MASTER,
            make_arrow_table(PRODUCT_MASTER, [{}]).drop_columns("activo"),
        )
    line = make_arrow_table(POS_EXPORT, [{"cantidad": -1876543210}]).drop_columns(
        ["canal", "subtotal"]
    )
    df = write_and_read(POS_EXPORT, line.append_column("Subtotal", [[2.5]]))
    expected = (1, -1876543210, 2.5, ["canal"])
    assert (
        collect_sorted_rows(df, "seq", "cantidad", "subtotal", "absent_columns")[0]
        == expected
    )


def test_parquet_files_are_grouped_by_footer_schema(spark, tmp_path):
    for name, values in {"a": [1], "b": ["1"], "c": [2, 3]}.items():
        pq.write_table(pa.table({"n": values}), tmp_path / name)
    a, b, c = ((tmp_path / name).as_uri() for name in "abc")
    unsupported_uris = ["other://host/1", "other://host/2"]
    assert group_by_layout(spark, [c, b, a, *unsupported_uris]) == [
        [a, c],
        [b],
        unsupported_uris[:1],
        unsupported_uris[1:],
    ]


def test_files_readable_only_by_spark_share_scans(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        parquet_files, "group_by_layout", lambda _, uris: [[uri] for uri in uris]
    )
    for n in range(3):
        pq.write_table(
            pa.table({"seq": [n], "n": [n], "text": [n or "a"]}), tmp_path / str(n)
        )
    df = parquet_files.scan_parquet(spark, str(tmp_path), NOTES).rows
    df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert collect_sorted_rows(df, "n", "text") == [(0, "a"), (1, "1"), (2, "2")]


def test_channel_is_required_only_in_files_with_channel_column(staging, tmp_path):
    base_columns = POS_EXPORT.without(
        "seq", "canal", "promocion_id", "campania_id"
    ).columns
    header = ",".join(base_columns)
    line = "5,2025-01-01,100,Centro,1,1,A,1,4,10,10"
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        f"{header}\n{line}\n{line.replace('10,10', 'diez,10')}\n"
    )
    (input_dir / "2.csv").write_text(f"canal,{header}\nWeb,{line}\n,{line}\n")

    lines_df = ingest_till_exports(str(input_dir), staging)
    assert collect_sorted_rows(lines_df, "seq", "channel_ok") == [
        (1, True),
        (3, True),
        (4, False),
    ]
    assert staging.rejected("ingest_ventas_raw").count() == 1
    metrics = stage_sales(staging.path(POS_EXPORT), staging)
    assert metrics == {"headers": 1, "lines": 2, "rejected": 1}
    stage_sales(str(input_dir), staging)
    reasons = collect_sorted_rows(staging.rejected("stage_sales"), "reason")
    assert reasons == [("channel",), ("unreadable:precio_unitario_cobrado",)]


def test_workbook_columns_are_resolved_by_header(spark, tmp_path):
    birth_date = date(1990, 5, 17)
    first_row = [" Íñigo 😀\n", SharedString(0), "007", "", birth_date, 3, "M"]
    second_row = [None, 4.0, birth_date, None, 12345678, "<Paz>", "A"]
    rich_text_xml = (
        "<r><t>a_x000D_</t></r><r><t>_x005F_x0041_</t></r><rPh><t>reading aid</t></rPh>"
    )
    write_workbook(
        tmp_path / "1.xlsx", [SHEET_HEADER, [], first_row], shared=[rich_text_xml]
    )
    write_workbook(
        tmp_path / "2.xlsx", [SHEET_HEADER[::-1], second_row], from_1904=True
    )
    (tmp_path / "~$1.xlsx").write_text("lock")
    df = read_raw(spark, str(tmp_path), CUSTOMER_SHEET).rows
    assert collect_sorted_rows(df, "seq", *SHEET_HEADER[:5], "id_localidad") == [
        (1, " Íñigo 😀\n", "a\r_x0041_", "007", None, birth_date, 3),
        (2, "A", "<Paz>", "12345678", None, birth_date, 4),
    ]


def test_workbook_read_parses_decimals_and_booleans(spark, tmp_path):
    header = "Categoria Producto Descripcion Color Talle SKU Precio_Lista Stock_Minimo Activo"
    common_cells = ["Remeras", "Remera", "lisa", "Azul", 38, "A"]
    values = [[19.990000000000002, 3, True], [1e-2, None, False], ["caro", 1, True]]
    write_workbook(
        tmp_path / "m.xlsx", [header.split(), *(common_cells + row for row in values)]
    )
    source = read_raw(spark, str(tmp_path / "m.xlsx"), PRODUCT_MASTER)
    assert collect_sorted_rows(
        source.rows, "talle", "precio_lista", "stock_minimo", "activo"
    ) == [
        ("38", Decimal("0.01"), None, False),
        ("38", Decimal("19.99"), 3, True),
    ]
    assert collect_sorted_rows(source.unreadable, "reason") == [
        ("unreadable:precio_lista",)
    ]


@pytest.mark.parametrize("content", [b"", b"not a zip file", None])
def test_unreadable_workbook_error_includes_filename(spark, tmp_path, content):
    write_workbook(tmp_path / "good.xlsx", [SHEET_HEADER])
    write_workbook(tmp_path / "broken.xlsx", [["nombre"]])
    if content is not None:
        (tmp_path / "broken.xlsx").write_bytes(content)
    with pytest.raises(
        (InputError, PythonException), match=r"unreadable workbook \S*broken.xlsx"
    ):
        read_raw(spark, str(tmp_path), CUSTOMER_SHEET)
