import pyarrow.parquet as pq

from tests.llm.support import read_sample_rows
from trastienda.llm.__main__ import main


def test_writes_one_report_row_per_document(spark, small_dir, tmp_path):
    main(["benchmark_leaks", f"--data={small_dir}", f"--output={tmp_path / 'leaks'}"])
    assert pq.read_table(tmp_path / "leaks").num_rows == len(
        read_sample_rows(small_dir)
    )
