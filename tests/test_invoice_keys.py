"""Parts and gaps of access keys against SQL, and on made-up keys."""

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from vinlake import schemas
from vinlake.plans import invoice_keys
from vinlake.plans.invoice_keys import KEY_PARTS_SQL, NUMBER_GAPS_SQL, access_key_parts, invoice_number_gaps


def with_check_digit(body: str) -> str:
    total = sum(int(d) * (2 + i % 8) for i, d in enumerate(reversed(body)))
    return body + str(0 if total % 11 < 2 else 11 - total % 11)


def key(number: int, series: int = 1, month: str = "2402") -> str:
    return with_check_digit(f"35{month}{'1' * 14}55{series:03d}{number:09d}1{'7' * 8}")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_match_sql(spark, request, monkeypatch, tables):
    folder = request.getfixturevalue(tables)
    monkeypatch.setattr(invoice_keys, "BLOCK", 16)
    assert_same_rows(access_key_parts(spark, folder), folder, KEY_PARTS_SQL)
    assert_same_rows(invoice_number_gaps(spark, folder), folder, NUMBER_GAPS_SQL)


def test_made_up_keys(spark, tmp_path):
    wrong = key(9)[:-1] + str((int(key(9)[-1]) + 1) % 10)
    rows = [(1, f" {key(2)} ", "000", "2024-02-29", " "), (2, key(4), "0004", "2024-03-01", "2" * 14),
            (3, key(5), None, None, "1" * 14), (3, key(5), None, None, "1" * 14), (4, wrong, "9", "2024-02-01", None),
            (5, key(2, series=2), "2", "2024-02-01", None), (6, key(9000), "9000", "2024-02-01", None),
            (7, key(7, month="2413"), "7", "2024-02-01", None), (8, "short", "1", None, None), (9, None, "1", None, None)]
    given = spark.createDataFrame(rows, "id long, chave_de_acesso string, invoice_number string, issued string, byd_cnpj_number string")
    given = given.withColumn("issuance_date", F.to_date("issued"))
    given.select([F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in schemas.RAW_SCHEMA.fields]).write.parquet(f"{tmp_path}/invoice_raw.parquet")
    parts = {r.id: r for r in access_key_parts(spark, str(tmp_path)).collect()}
    assert sorted(parts) == [1, 2, 3, 4, 5, 6, 7]
    assert (parts[1].contradicts, parts[1].supplies) == (["invoice_number"], ["byd_cnpj_number"])
    assert parts[2].contradicts == ["byd_cnpj_number", "issuance_date"]
    assert parts[3].supplies == ["invoice_number", "issuance_date"]
    assert [parts[i].check_ok for i in (3, 4)] == [True, False] and parts[7].key_month == "2024-13"
    gaps = sorted((r.first_missing, r.last_missing, r.missing, r.key_before, r.key_after)
                  for r in invoice_number_gaps(spark, str(tmp_path)).collect())
    assert gaps == [(3, 3, 1, key(2), key(4)), (6, 6, 1, key(5), key(7, month="2413")),
                    (8, 8999, 8992, key(7, month="2413"), key(9000))]
