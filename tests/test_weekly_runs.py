"""Weekly reports over several orders exports, by value. All people, contracts and devices are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from netledger.plans import weekly
from netledger.streaming.weekly import weekly_report_incremental

TABLES = {
    "install_orders": ["kind", "status", "result", "client_id", "client_name", "national_id", "contract_id", "latitude", "longitude",
                       "contract_address", "plan_name", "finished_at", "order_id"],
    "contract_snapshots": ["contract_id", "client_name", "email", "phones", "pppoe_user", "status", "mac_address", "plan_name", "stratum", "contract_address"],
    "subscriber_snapshots": ["client_id", "name", "email", "phone", "mobile", "extra_address", "neighbourhood", "zone"],
}


def put(spark, folder, name, rows, part="part-0"):
    """Add rows, given as dicts, to a stored table."""
    columns = TABLES[name]
    values = [(r["ord"], r["source_file"], *(r.get(c, "") for c in columns)) for r in rows]
    schema = "ord bigint, source_file string, " + ", ".join(f"{c} string" for c in columns)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    spark.createDataFrame(values, schema).toPandas().to_parquet(f"{folder}/{name}.parquet/{part}.parquet")


def order(ord, source, person, **more):
    return {"ord": ord, "source_file": source, "kind": "Instalación", "status": "Cerrado", "result": "EXITOSA ", "client_id": f"{person}.0", "contract_id": str(person),
            "national_id": f" {1000 + person}.0", "client_name": f"ANA MARIA PEREZ {person}", "finished_at": "2026-04-02 10:00:00 -0500", "order_id": f"o{ord}", **more}


@pytest.fixture()
def exports(spark, tmp_path):
    folder = str(tmp_path)
    put(spark, folder, "install_orders", [order(1, "orders_1.csv", 1), order(2, "orders_1.csv", 2), order(3, "orders_1.csv", 3, result="Fallida"), order(4, "orders_1.csv", 9)])
    put(spark, folder, "contract_snapshots", [
        {"ord": 1, "source_file": "c1", "contract_id": "1.0", "phones": "3001112223 - +573004445556", "status": "Habilitado", "stratum": "2", "contract_address": "Calle 1"},
        {"ord": 2, "source_file": "c1", "contract_id": "2", "email": "Two@Example.com ", "status": "Suspendido", "contract_address": "Calle 2"}])
    put(spark, folder, "subscriber_snapshots", [{"ord": 1, "source_file": "s1", "client_id": "1", "email": "one@example.com", "neighbourhood": "Centro", "mobile": "+573009998887"}])
    state = {"cedulas_procesadas": ["1009"], "ultimo_id_cuenta": 40, "indice_cedula": {"1009.0": "A 000040"}, "indice_email": {}}
    spark.createDataFrame([(1, json.dumps(state))], "registry_id long, body string").withColumn("saved_at", F.lit("2026-01-01").cast("timestamp_ntz")) \
        .write.parquet(f"{folder}/registry_docs.parquet")
    page = "<table><tbody><tr><td>1</td><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td><td>f</td><td>g</td><td>h</td></tr></tbody></table>"
    spark.createDataFrame([(1, "u", "other", None, page)], "page_id long, url string, kind string, period string, html string") \
        .withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{folder}/listing_pages.parquet")
    return folder


def people(report):
    return [(r.account_id, r.national_id) for r in report.collect()]


def test_report_rows_by_value(spark, exports):
    rows = [r.asDict() for r in weekly.weekly_installation_report(spark, exports).drop("account_no").collect()]
    fixed = {"department_code": "52", "department": "Nariño", "municipality_code": "52356", "municipality": "Ipiales", "nationality": "Colombia", "latitude": "", "longitude": "",
             "document_type": "CÉDULA DE CIUDADANÍA", "sworn_statement": "SI", "install_date": "2026-04-02", "serial": "PENDIENTE", "end_date": "", "suspension_cause": ""}
    names = [(r.pop("given_name"), r.pop("family_name")) for r in rows]
    assert all(given and family for given, family in names)
    assert rows == [
        fixed | {"account_id": "A 000041", "national_id": "1001", "phone": "3001112223", "mobile_shown": "3001112223", "email": "one@example.com", "address": "Calle 1",
                 "neighbourhood": "Centro", "stratum": "2", "service_status": "OPERATIVO"},
        fixed | {"account_id": "A 000042", "national_id": "1002", "phone": "", "mobile_shown": "", "email": "Two@Example.com", "address": "Calle 2",
                 "neighbourhood": "", "stratum": "PENDIENTE", "service_status": "SUSPENDIDO"}]
    assert weekly.regulator_layout(spark, exports).columns == [header for _, header in weekly.REGULATOR_COLUMNS]
    record = weekly.subscriber_records(spark, exports).where("client_id = '1'").first()
    assert (record.national_id, record.phone, record.mobile, record.contract_id) == ("1001", "3001112223", "3009998887", "1")


def test_the_next_export_goes_on_and_a_rerun_changes_nothing(spark, exports):
    first = people(weekly.weekly_installation_report(spark, exports))
    assert first == people(weekly.weekly_installation_report(spark, exports)) == [("A 000041", "1001"), ("A 000042", "1002")]
    repeated = [order(i + 10, "orders_2.csv", p) for i, p in enumerate([1, 2, 5, 9, 6])]
    put(spark, exports, "install_orders", repeated, "part-1")
    assert people(weekly.weekly_installation_report(spark, exports)) == [("A 000043", "1005"), ("A 000044", "1006")]
    assert people(weekly.weekly_installation_report(spark, exports)) == [("A 000043", "1005"), ("A 000044", "1006")]
    assert {r[0] for r in weekly.accumulate_seen_ids(spark, exports).collect()} == {"1001", "1002", "1005", "1006", "1009"}
    index = {(r.kind, r.key): r.account_id for r in weekly.upsert_account_indexes(spark, exports).collect()}
    assert index == {("national_id", "1009"): "A 000040", ("national_id", "1001"): "A 000041", ("national_id", "1002"): "A 000042", ("national_id", "1005"): "A 000043",
                     ("national_id", "1006"): "A 000044", ("email", "one@example.com"): "A 000041", ("email", "two@example.com"): "A 000042"}


def test_a_commit_that_was_not_finished_is_no_commit(spark, exports):
    ledger, _ = weekly.weekly_run(spark, exports)
    for path in ledger.commits().values():
        os.rename(f"{path.removeprefix('file:')}/_SUCCESS", f"{path.removeprefix('file:')}/_lost")
    assert ledger.commits() == {} and ledger.last_no() == 40
    assert people(weekly.weekly_installation_report(spark, exports)) == [("A 000041", "1001"), ("A 000042", "1002")]


def test_stream_reports_exports_in_order_and_resumes(spark, exports):
    # The second export comes in two files, one of them before the first export's.
    put(spark, exports, "install_orders", [order(20, "orders_2.csv", 5), order(21, "orders_2.csv", 1)], "a")
    put(spark, exports, "install_orders", [order(22, "orders_2.csv", 6)], "z")
    first = sorted(map(tuple, weekly_report_incremental(spark, exports).select("account_id", "source_file", "national_id").collect()))
    assert first == [("A 000041", "orders_1.csv", "1001"), ("A 000042", "orders_1.csv", "1002"), ("A 000043", "orders_2.csv", "1005"), ("A 000044", "orders_2.csv", "1006")]
    # A late file of the second export, and a third one.
    put(spark, exports, "install_orders", [order(23, "orders_2.csv", 7), order(24, "orders_3.csv", 8), order(25, "orders_3.csv", 2)], "zz")
    again = sorted(map(tuple, weekly_report_incremental(spark, exports).select("account_id", "source_file", "national_id").collect()))
    assert again == first + [("A 000045", "orders_2.csv", "1007"), ("A 000046", "orders_3.csv", "1008")]
    assert weekly_report_incremental(spark, exports).count() == 6


def test_exports_that_arrive_together_share_their_lookups(spark, exports, monkeypatch):
    put(spark, exports, "install_orders", [order(5, "orders_2.csv", 7), order(6, "orders_2.csv", 1)], part="part-1")
    made = []
    serials = weekly.inventory_serials
    monkeypatch.setattr(weekly, "inventory_serials", lambda pages: made.append(pages) or serials(pages))
    rows = weekly_report_incremental(spark, exports).select("source_file", "ord", "account_no").orderBy("account_no").collect()
    assert list(map(tuple, rows)) == [("orders_1.csv", 1, 41), ("orders_1.csv", 2, 42), ("orders_2.csv", 5, 43)]
    assert len(made) == 1
