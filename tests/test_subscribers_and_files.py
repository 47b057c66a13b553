"""CSV rules, stored state and reports, and jobs over the subscriber base, on small made-up rows."""

import csv
import datetime as dt
import io
import os

from netledger.plans import billing, tickets
from netledger.plans.weekly import merged_indexes, new_index_entries
from netledger.storage import newest_version, publish


def _table(spark, like, folder, name, rows):
    """A table with the columns of the one in ``like``; what a row doesn't name is null."""
    schema = spark.read.parquet(os.path.join(like, f"{name}.parquet")).schema
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_a_write_that_never_finished_is_not_read(spark, scratch):
    folder = os.path.join(scratch, "state")
    assert newest_version(spark, folder) is None
    publish(spark.range(3), folder)
    os.makedirs(os.path.join(folder, "99999999999999999999-lost"))
    assert spark.read.parquet(newest_version(spark, folder)).count() == 3


def test_index_keys_that_identify_nobody_are_skipped(spark):
    records = spark.createDataFrame([("None", "nan", "A 000001", 1), ("A@x.co ", "7.0", "A 000002", 2)],
                                    "email string, national_id string, account_id string, account_no long")
    old = spark.createDataFrame([("NaN", "A 000009"), ("7", "A 000008")], "key string, account_id string")
    got = {tuple(r) for r in merged_indexes(old.limit(0), old, new_index_entries(records)).collect()}
    assert got == {("email", "a@x.co", "A 000002"), ("national_id", "7", "A 000002")}


def test_unbilled_months_start_with_the_contract_and_void_invoices_do_not_bill(spark, small, scratch):
    contract = {"source_file": "b", "status": "Habilitado", "client_id": "9.0"}
    _table(spark, small, scratch, "contract_snapshots", [
        {**contract, "ord": 1, "contract_id": "1", "start_date": "15/02/2026"}, {**contract, "ord": 2, "contract_id": "2", "created_at": "01/04/2026 10:00"},
        {**contract, "ord": 3, "contract_id": "3", "status": "Retirado"}, {**contract, "ord": 4, "contract_id": "4", "start_date": "01/05/2026"}])
    invoice = {"source_file": "f", "file_modified_at": dt.datetime(2026, 4, 30), "client_id": "other", "status": "Pendiente"}
    _table(spark, small, scratch, "invoice_rows", [
        {**invoice, "ord": 1, "contract_id": "1.0", "issued_at": "01/03/2026"}, {**invoice, "ord": 2, "contract_id": "2", "issued_at": "01/04/2026", "status": "Anulado"}])
    got = {tuple(r) for r in billing.unbilled_contract_months(spark, scratch).collect()}
    assert got == {("1", "2026-02", "9", ""), ("1", "2026-04", "9", ""), ("2", "2026-04", "9", "")}


def test_service_levels_count_each_ticket_once(spark, small, scratch):
    ticket = {"created_at": "01/04/2026 08:00", "due_at": "03/04/2026 08:00", "category": "Lentitud"}
    _table(spark, small, scratch, "ticket_exports", [
        {**ticket, "ord": 1, "finished_at": "01/04/2026 10:00"}, {**ticket, "ord": 2, "closed_at": "05/04/2026 08:00"}, {**ticket, "ord": 3},
        {**ticket, "ord": 4, "due_at": "?", "finished_at": "02/04/2026 08:00:00"}, {"ord": 5, "category": "Lentitud", "finished_at": "02/04/2026"}])
    got = {tuple(r) for r in tickets.ticket_service_levels(spark, scratch).collect()}
    assert got == {("2026-04", "velocidad", 4, 3, 1, 1, 1, 24.0), ("", "velocidad", 1, 1, 0, 0, 0, None)}


def test_old_debt_stays_in_its_own_column(spark, small, scratch):
    invoice = {"source_file": "f", "file_modified_at": dt.datetime(2026, 4, 30), "client_id": "1", "status": "Pagado"}
    rows = [("30/04/2026", None, "5"), ("29/04/2026", None, "7"), ("31/03/2026", "?", "11"), ("01/01/2026", "30/03/2026 10:00", "13"), ("01/03/2026", None, "17"),
            ("29/01/2026", None, "-19"), ("30/01/2026", None, "23"), ("x", None, "29"), ("01/01/2020", None, "0")]
    _table(spark, small, scratch, "invoice_rows", [{**invoice, "ord": i, "due_first": a, "due_second": b, "balance": v} for i, (a, b, v) in enumerate(rows)]
           + [{**invoice, "ord": 90, "client_id": "2", "balance": "0"}, {**invoice, "ord": 91, "client_id": None, "balance": "3"}, {**invoice, "ord": 92, "client_id": "3", "balance": "3", "status": "Anulado"}])
    got = [tuple(r) for r in billing.receivables_ageing(spark, scratch).collect()]
    assert got == [("1", 86.0, 5.0, 18.0, 30.0, 23.0, -19.0, 29.0, dt.date(2026, 1, 30))]


def _scans(df, column):
    """How many table scans of the plan read ``column``."""
    return sum("FileScan" in line and f"{column}#" in line for line in df._jdf.queryExecution().executedPlan().toString().splitlines())


def test_client_lists_follow_from_one_pass_over_invoices(spark, small, scratch):
    contract = {"source_file": "b", "plan_name": " Uno", "status": "Habilitado"}
    _table(spark, small, scratch, "contract_snapshots", [
        {**contract, "ord": 1, "contract_id": "a"}, {**contract, "ord": 2, "contract_id": "b", "plan_name": None, "status": "HABILITADO "},
        {**contract, "ord": 3, "contract_id": "c", "status": "Retirado"}, {**contract, "ord": 4, "contract_id": "a", "plan_name": "Dos"}])
    invoice = {"source_file": "f", "file_modified_at": dt.datetime(2026, 4, 30), "client_id": "1", "status": "Pagado", "details": "2026-01-01"}
    _table(spark, small, scratch, "invoice_rows", [
        {**invoice, "ord": 1, "contract_id": "a", "issued_at": "01/01/2026"}, {**invoice, "ord": 2, "contract_id": " b", "issued_at": "01/02/2026"},
        {**invoice, "ord": 3, "contract_id": "a ", "issued_at": "01/03/2026"}, {**invoice, "ord": 4, "issued_at": "01/01/2026"},
        {**invoice, "ord": 5, "contract_id": "c"}, {**invoice, "ord": 6, "client_id": "2"}, {**invoice, "ord": 7, "client_id": None, "contract_id": "a"},
        {**invoice, "ord": 8, "client_id": "3", "contract_id": "a", "status": "Anulado"}])
    lists = billing.client_distinct_lists_job(spark, scratch)
    assert {tuple(r) for r in lists.collect()} == {("1", "b, a, c", "HABILITADO, Habilitado", "Dos"), ("2", "", "", "")}
    assert _scans(lists, "due_second") <= 1


def test_arrears_are_found_without_names_of_clients(spark, small, scratch):
    invoice = {"source_file": "f", "file_modified_at": dt.datetime(2026, 4, 30), "client_id": "1", "client_name": "Ana", "status": "Pendiente", "amount": "$ 7,50"}
    old, late = {"issued_at": "01/01/2026", "due_second": "20/01/2026"}, {"issued_at": "01/02/2026", "due_second": "20/02/2026"}
    _table(spark, small, scratch, "invoice_rows", [
        {**invoice, **old, "ord": 1, "status": " pagado"}, {**invoice, **late, "ord": 2, "amount": "x"}, {**invoice, **late, "ord": 3},
        {**invoice, **old, "ord": 4, "client_id": "2"}, {**invoice, **late, "ord": 5, "client_id": "2", "status": "PAGADO"},
        {**invoice, "ord": 6, "client_id": "3", "due_first": "01/01/2026"}, {**invoice, **old, "ord": 7, "client_id": None},
        {**invoice, "ord": 8, "client_id": "4", "due_second": "25/04/2026"}, {**invoice, "ord": 9, "client_id": "5", "due_second": "24/04/2026"},
        {**invoice, **old, "ord": 10, "client_id": "5 ", "status": None}, {**invoice, **old, "ord": 11, "client_id": "6", "status": "Anulado"}])
    arrears = billing.clients_in_arrears(spark, scratch, dt.date(2026, 4, 30))
    assert _scans(arrears, "client_id") == 1 and _scans(arrears, "client_name") == 0
    assert {tuple(r) for r in arrears.collect()} == {("1", 2, 1, 7.5, dt.datetime(2026, 2, 20)), ("5", 2, 0, 0.0, dt.datetime(2026, 4, 24))}


def test_one_invoice_bills_a_month_whatever_else_it_says(spark, small, scratch):
    contract = {"source_file": "b", "status": "Habilitado", "start_date": "01/03/2026", "frequency": " mensual"}
    _table(spark, small, scratch, "contract_snapshots", [{**contract, "ord": i, "contract_id": c} for i, c in enumerate(["1", "2.0", "3", "4 .0", "4", None, " "])])
    invoice = {"source_file": "f", "file_modified_at": dt.datetime(2026, 4, 30), "contract_id": "1"}
    _table(spark, small, scratch, "invoice_rows", [
        {**invoice, "ord": 1, "details": "2026-03-01", "client_id": "7"}, {**invoice, "ord": 2, "details": "2026-03-31", "due_second": "x", "status": "Anulado"},
        {**invoice, "ord": 3, "contract_id": " 1.0", "issued_at": "05/03/2026", "due_first": "y"}, {**invoice, "ord": 4},
        {**invoice, "ord": 5, "contract_id": "2", "issued_at": "2026-04-01"}, {**invoice, "ord": 6, "contract_id": "2.0 ", "issued_at": "01/03/2026"},
        {**invoice, "ord": 7, "contract_id": None, "issued_at": "01/03/2026"}, {**invoice, "ord": 8, "contract_id": "4 .0", "issued_at": "01/03/2026"},
        {**invoice, "ord": 9, "contract_id": "3", "issued_at": "01/03/2026", "file_modified_at": dt.datetime(2026, 3, 31)}])
    unbilled = billing.unbilled_contract_months(spark, scratch)
    assert _scans(unbilled, "details") == 1 and _scans(unbilled, "due_second") == 0
    assert {tuple(r) for r in unbilled.collect()} == {(c, m, "", "mensual") for c, m in [
        ("1", "2026-04"), ("3", "2026-03"), ("3", "2026-04"), ("4 ", "2026-04"), ("4", "2026-03"), ("4", "2026-04")]}


def test_amounts_and_paid_flags_are_parsed_before_invoices_are_sent(spark, small, scratch):
    invoice = {"source_file": "f", "file_modified_at": dt.datetime(2026, 4, 30), "client_id": "1", "issued_at": "01/04/2026", "status": "Pendiente"}
    _table(spark, small, scratch, "invoice_rows", [
        {**invoice, "ord": 1, "amount": "5", "balance": "5"}, {**invoice, "ord": 2, "amount": "$ 1.234,50", "status": "pagado "},
        {**invoice, "ord": 3, "client_id": "2", "status": None}, {**invoice, "ord": 4, "client_id": "3", "amount": "?", "balance": "COP -7"}])
    rows = billing.billable_invoices(spark.read.parquet(os.path.join(scratch, "invoice_rows.parquet"))).select("ord", "amount_value", "balance_value", "is_paid")
    before_sending = rows._jdf.queryExecution().executedPlan().toString().rpartition("WindowGroupLimit")[2]
    assert all(f"AS {c}" in before_sending for c in ("amount_value", "balance_value", "is_paid"))
    assert {tuple(r) for r in rows.collect()} == {(2, 1234.5, 0.0, True), (3, 0.0, 0.0, False), (4, 0.0, -7.0, False)}
