"""Tests for compression of stored tables, using synthetic ids."""

from tillwise.sources.store import Table


def test_hex_ids_compress_to_about_half_a_byte_per_digit(spark, tmp_path):
    n_rows = 20_000
    table = Table(spark, str(tmp_path))
    table.replace(
        spark.range(0, n_rows, 1, 2).selectExpr("sha2(string(id), 256) AS customer_id")
    )
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("*.parquet"))
        < 40 * n_rows
    )
    assert table.read().distinct().count() == n_rows
