"""Streams under disorder: late files, repeated files and stops at the worst moment."""

from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.comparing import collect_sorted_rows
from tests.support.shop import make_arrow_table
from trastienda.schemas.model import ID, Field, Table
from trastienda.schemas.raw import CUSTOMER_SHEET, PURCHASE_EXPORT, POS_EXPORT
from trastienda.schemas.stored import CUSTOMERS, SALE_HEADERS, STOCK_MOVEMENTS
from trastienda.sources.warehouse import Transaction, Warehouse
from trastienda.streaming import customers, ledger, purchases, sales
from trastienda.streaming.batches import FOLDERS_PER_MERGE_SETTING, BatchTransaction
from trastienda.streaming.runner import get_committed_row_count


class StreamingJob:
    """A streaming job with its inboxes, run afresh from its saved progress each time."""

    def __init__(self, spark, folder: Path, data_dir: str, start, *tables):
        self._spark, self._start = spark, start
        self._root = Warehouse(spark, str(folder / "warehouse")).inherit(data_dir).root
        self._inboxes = {table: folder / table.name for table in tables}
        for inbox in self._inboxes.values():
            inbox.mkdir()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._root)

    def deliver(self, table, *rows: dict, without=(), renamed=None) -> None:
        contents = make_arrow_table(table, rows).drop_columns(list(without))
        contents = contents.rename_columns(renamed or {})
        pq.write_table(contents, self._inboxes[table] / f"{uuid4().hex}.parquet")

    def rows_written(self) -> int:
        return sum(
            pq.read_metadata(each).num_rows
            for each in Path(self._root).rglob("*.parquet")
        )

    def run(self) -> None:
        self._start(
            *map(str, self._inboxes.values()), self.warehouse
        ).awaitTermination()

    def crash(self, after_commit: bool) -> None:
        """Stop a batch once its files are written, before Spark records it as done."""
        finish = Transaction.__exit__

        def stop(transaction, *error) -> None:
            if after_commit:
                finish(transaction, *error)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Transaction, "__exit__", stop)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run()

    def rows(self, table, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.warehouse.read(table), *columns)


@pytest.mark.parametrize("after_commit", [False, True])
def test_an_earlier_line_that_comes_later_takes_the_header(
    spark, tmp_path, shop, after_commit
):
    job = StreamingJob(spark, tmp_path, shop(), sales.start_sales_ingest, POS_EXPORT)
    job.deliver(
        POS_EXPORT,
        {"seq": 5, "empleado_id": 7},
        {"seq": 6, "ticket_nro": 2**40 + 2**21},
    )
    job.run()
    job.deliver(POS_EXPORT, {"sucursal": "Sur", "empleado_id": None}, {"cantidad": 0})
    job.crash(after_commit)
    job.run()
    headers = job.rows(
        sales.LIVE_TICKETS, "branch", "employee_id", "total", "line_count"
    )
    assert headers == [("Centro", 1, 10, 1), ("Sur", 7, 20, 2)]
    assert job.rows(sales.LIVE_SALE_LINES, "seq") == [(1,), (5,), (6,)]
    assert job.rows(sales.REJECTED_SALE_LINES, "seq", "reason") == [(2, "quantity")]


def test_a_line_counts_in_its_hour_years_later(spark, tmp_path, shop):
    job = StreamingJob(spark, tmp_path, shop(), sales.start_hourly_revenue, POS_EXPORT)
    job.deliver(POS_EXPORT, {"sucursal": None}, {}, {"fecha_hora": "2030-01-01"})
    job.crash(after_commit=True)
    job.deliver(POS_EXPORT, {"sucursal": None, "fecha_hora": "2025-03-01 10:59:59"})
    job.run()
    assert job.rows(sales.HOURLY_REVENUE, "hour_start", "branch", "revenue") == [
        (datetime(2025, 3, 1, 10), None, 20),
        (datetime(2025, 3, 1, 10), "Centro", 10),
        (datetime(2030, 1, 1), "Centro", 10),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_resent_lines_are_dropped_across_restarts(spark, tmp_path, shop, after_commit):
    job = StreamingJob(
        spark, tmp_path, shop(), purchases.start_resend_filter, PURCHASE_EXPORT
    )
    lines = [{}, {}, {"cantidad": None}]
    job.deliver(PURCHASE_EXPORT, *lines)
    job.crash(after_commit)
    job.deliver(PURCHASE_EXPORT, *lines, {"cantidad": 6})
    job.run()
    assert job.rows(purchases.DISTINCT_PURCHASE_LINES, "cantidad") == [
        (None,),
        (5,),
        (6,),
    ]
    assert list(
        Path(job.warehouse.root).rglob("*.changelog")
    ), "the state isn't in RocksDB"


def test_customers_keep_their_ids_and_former_emails(spark, tmp_path, shop):
    # The addresses are made up for the test.
    job = StreamingJob(
        spark, tmp_path, shop(), customers.start_customer_upsert, CUSTOMER_SHEET
    )
    job.deliver(CUSTOMER_SHEET, {"email": "old@a.test"}, {"email": "new@a.test"})
    job.crash(after_commit=True)
    job.deliver(
        CUSTOMER_SHEET,
        {"seq": 3, "dni": "150", "email": "old@a.test"},
        {"seq": 4, "dni": "1"},
    )
    job.run()
    expected = [(1, "100", None), (2, "200", "new@a.test"), (3, "1", None)]
    assert job.rows(CUSTOMERS, "id", "dni", "email") == expected
    assert job.rows(customers.REJECTED_CUSTOMERS, "seq", "reason") == [
        (3, "taken:email")
    ]


def test_a_variant_alerts_again_only_after_recovering(spark, tmp_path, shop):
    data = shop(variantes=[{"stock_minimo": 2}])
    job = StreamingJob(
        spark, tmp_path, data, ledger.start_low_stock_alerts, STOCK_MOVEMENTS
    )
    movements = [
        {"id": at, "cantidad": change}
        for at, change in enumerate([1, 1, -1, -1, 3, -1, -0.5], 1)
    ]
    job.deliver(STOCK_MOVEMENTS, *movements[:3])
    job.crash(after_commit=True)
    job.deliver(STOCK_MOVEMENTS, *movements[3:])
    job.run()
    assert job.rows(ledger.LOW_STOCK_ALERTS, "movement_id", "stock") == [
        (3, 1),
        (7, 1.5),
    ]


@pytest.mark.parametrize(
    "first", [SALE_HEADERS, STOCK_MOVEMENTS], ids=lambda table: table.name
)
def test_postings_match_whichever_side_comes_first(spark, tmp_path, shop, first):
    job = StreamingJob(
        spark,
        tmp_path,
        shop(),
        ledger.start_posting_match,
        SALE_HEADERS,
        STOCK_MOVEMENTS,
    )
    times = ["01 09:59:59", "01 10:00:00", "02 10:00:00", "02 10:00:00.000001"]
    posting = {"tipo_movimiento_id": 1, "referencia_id": 1}
    sides = {
        SALE_HEADERS: [{}, {}],
        STOCK_MOVEMENTS: [
            {**posting, "fecha_hora": f"2024-03-{time}"} for time in times
        ],
    }
    for table in sorted(sides, key=lambda table: table is not first):
        job.deliver(table, *sides[table])
        job.run()
    expected = [(1, 2, 2, datetime(2024, 3, 1, 10)), (2, 0, 0, None)]
    assert collect_sorted_rows(ledger.get_posting_status(job.warehouse)) == expected
    assert job.rows(ledger.PENDING_POSTINGS) == []


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (sales.start_sales_ingest, sales.LIVE_TICKETS),
        (sales.start_hourly_revenue, sales.HOURLY_REVENUE),
    ],
)
def test_a_till_without_channels_counts_but_an_empty_channel_does_not(
    spark, tmp_path, shop, start, table
):
    job = StreamingJob(spark, tmp_path, shop(), start, POS_EXPORT)
    job.deliver(POS_EXPORT, {}, {}, without=["seq", "canal", "promocion_id"])
    job.deliver(POS_EXPORT, {"canal": None})
    job.run()
    assert job.rows(table, "branch", "channel", "line_count") == [("Centro", None, 2)]


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (sales.start_hourly_revenue, POS_EXPORT),
        (purchases.start_resend_filter, PURCHASE_EXPORT),
    ],
)
def test_a_file_without_a_required_column_stops_the_stream(
    spark, tmp_path, shop, start, table
):
    job = StreamingJob(spark, tmp_path, shop(), start, table)
    job.deliver(table, {})
    job.deliver(table, {}, without=["cantidad"])
    with pytest.raises(
        StreamingQueryException, match="lacks the required columns cantidad"
    ):
        job.run()
    assert job.warehouse.notes == {}


def test_a_sheet_may_spell_the_locality_differently_and_omit_seq(spark, tmp_path, shop):
    job = StreamingJob(
        spark,
        tmp_path,
        shop(clientes=[]),
        customers.start_customer_upsert,
        CUSTOMER_SHEET,
    )
    rows = [{"nombre": "First"}, {"nombre": "Second"}]
    alias = {"id_localidad": "localidad_id"}
    job.deliver(CUSTOMER_SHEET, *rows, without=["seq", "fecha_alta"], renamed=alias)
    job.run()
    [(name, locality, signed_up)] = job.rows(
        CUSTOMERS, "nombre", "localidad_id", "fecha_alta"
    )
    assert (name, locality) == ("First", 1) and signed_up is not None


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (sales.start_sales_ingest, [POS_EXPORT]),
        (sales.start_hourly_revenue, [POS_EXPORT]),
        (customers.start_customer_upsert, [CUSTOMER_SHEET]),
        (ledger.start_low_stock_alerts, [STOCK_MOVEMENTS]),
        (ledger.start_posting_match, [SALE_HEADERS, STOCK_MOVEMENTS]),
    ],
)
def test_a_small_batch_after_a_large_one_writes_little(
    spark, tmp_path, shop, start, tables
):
    def row(key: int, position: int) -> dict:
        # The address is made up for the test.
        texts = {"dni": str(key), "email": f"{key}@a.test", "sucursal": str(key)}
        ids = dict.fromkeys(["ticket_nro", "variante_id", "referencia_id"], key)
        return {
            **texts,
            **ids,
            "tipo_movimiento_id": 1,
            "id": position,
            "seq": position,
        }

    job = StreamingJob(spark, tmp_path, shop(), start, *tables)
    job.deliver(tables[-1], *(row(at, at) for at in range(1, 301)))
    job.run()
    before = job.rows_written()
    job.deliver(tables[-1], row(7, 301))
    job.run()
    assert 0 < job.rows_written() - before <= 3
    name = start.__name__.removeprefix("start_")
    assert get_committed_row_count(job.warehouse, name) == 301


@pytest.mark.parametrize("after_commit", [False, True])
def test_a_stop_while_folders_merge_loses_nothing(
    spark, tmp_path, shop, configure, after_commit
):
    configure({FOLDERS_PER_MERGE_SETTING: "2"})
    job = StreamingJob(spark, tmp_path, shop(), sales.start_hourly_revenue, POS_EXPORT)
    for seq in range(3):
        job.deliver(POS_EXPORT, {"seq": seq})
        if seq == 2:
            job.crash(after_commit)
        job.run()
    assert job.rows(sales.HOURLY_REVENUE, "line_count", "revenue") == [(3, 30)]
    assert len(job.warehouse.contents(sales.HOURLY_REVENUE).folders) == 2


def test_merged_folders_keep_all_rows_and_the_latest_patch(spark, tmp_path, configure):
    configure({FOLDERS_PER_MERGE_SETTING: "2"})
    log, state = (
        Table(name, Field("id", ID), Field("batch", ID)) for name in ("log", "state")
    )
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction() as transaction:
        transaction.append(log, spark.sql("SELECT 9L AS id, 9L AS batch"))
    [loaded] = warehouse.contents(log).folders

    rows = list(zip((1, 2, 1, 1, 2, 3), range(6)))
    for key, batch in rows:
        row = spark.sql(f"SELECT {key}L AS id, {batch}L AS batch")
        with BatchTransaction(warehouse) as transaction:
            transaction.append(log, row)
            transaction.patch(state, row)

    reopened = Warehouse(spark, str(tmp_path))
    assert collect_sorted_rows(reopened.read(log)) == [*sorted(rows), (9, 9)]
    assert collect_sorted_rows(reopened.read(state)) == [(1, 3), (2, 4), (3, 5)]
    first, *streamed = reopened.contents(log).folders
    assert (
        first == loaded and len(streamed) == len(reopened.contents(state).patches) == 3
    )
