"""Steps the jobs must take besides computing rows.

Refusing an empty report, rejecting unusable files, replacing a same-day
report, tolerating an absent input, and streams that neither lose nor repeat
rows when restarted or split differently.  Inputs are copies of the small
table set, altered where a case needs it.
"""

import datetime as dt
import os
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netledger.plans import billing, tickets, weekly
from netledger.plans import validation as V
from netledger.streaming.feeds import feed_upsert_stream, run_feed_upsert
from netledger.streaming.tickets import run_ticket_stream
from netledger.sources.registry import email_index
from tests.oracle_support import rows_of_spark


def copy_tables(spark, src, dst, names, change=None):
    """Copy tables ``names`` from ``src`` to ``dst``; ``change`` maps a name to a DataFrame edit."""
    for n in names:
        df = spark.read.parquet(os.path.join(src, f"{n}.parquet"))
        if change and n in change:
            df = change[n](df)
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{n}.parquet"))


# -- refusing an empty billing report ----------------------------------------

def test_billing_refuses_an_export_without_billable_rows(spark, small, scratch):
    # Every invoice is made void: nothing can be billed.
    copy_tables(spark, small, scratch, ["invoice_rows", "contract_snapshots", "subscriber_snapshots", "registry_docs"],
                {"invoice_rows": lambda d: d.withColumn("status", F.lit(" anulado "))})
    with pytest.raises(ValueError, match="billable"):
        billing.filter_billable_rows(spark, scratch)
    with pytest.raises(ValueError, match="billable"):
        billing.billing_report(spark, scratch)


def test_billing_refuses_rows_without_clients(spark, small, scratch):
    copy_tables(spark, small, scratch, ["invoice_rows"],
                {"invoice_rows": lambda d: d.withColumn("client_id", F.lit("  "))})
    with pytest.raises(ValueError):
        billing.filter_billable_rows(spark, scratch)


# -- raw export files ------------------------------------------------------------

def _export_files(spark, folder, files):
    rows = [(i, path, dt.datetime(2026, 4, 30, 8, i), content) for i, (path, content) in enumerate(files, 1)]
    df = spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp_ntz, content binary")
    df.write.mode("overwrite").parquet(os.path.join(folder, "export_files.parquet"))


# Made-up export files: one Latin-1 file with semicolons and a quoted cell,
# one UTF-8 file with a byte-order mark, and one lacking the contract column.
GOOD_LATIN1 = ("ID CLIENTE;ID CONTRATO;Nombre Cliente;FECHA EMISIÓN;ESTADO;MONTO\r\n"
               "11;501;\"Peña; Ana\";02/03/2026;Pagado;\"$ 60.000,00\"\r\n"
               ";502;Luis;2026-03-05;ANULADO;60000\r\n").encode("latin-1")
GOOD_BOM = ("\ufeff Id Cliente ,ID_CONTRATO,VALOR,DETALLES\r\n"
            "12,503,\"60,000.00\",Servicio 2026-02-01 - 2026-02-28\r\n").encode("utf-8")
NO_CONTRACT = "ID CLIENTE,MONTO\r\n13,100\r\n".encode("utf-8")


# -- dated reports ---------------------------------------------------------------

def test_reports_are_worked_out_before_they_are_sorted(spark, medium):
    plan = billing.billing_report(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" in plan
    assert "Join" not in plan and "Aggregate" not in plan


# -- optional ticket export ------------------------------------------------------

def test_absent_ticket_export_gives_no_report_and_no_error(spark, scratch):
    assert tickets.scan_optional_csv(spark, scratch).isEmpty()


def test_empty_ticket_export_gives_an_empty_matrix_of_known_accounts(spark, small, scratch):
    copy_tables(spark, small, scratch, ["ticket_exports", "registry_docs"],
                {"ticket_exports": lambda d: d.limit(0)})
    m = tickets.ticket_matrix_report(spark, scratch)
    assert all(c == "" for r in m.collect() for cat in tickets.CELLS for c in r[cat])


# -- streams ---------------------------------------------------------------------

def test_feed_stream_is_order_free_and_a_restart_adds_nothing(spark, medium, scratch):
    feeds = spark.read.parquet(os.path.join(medium, "project_feeds.parquet"))
    src = os.path.join(scratch, "feeds")
    # Newest submissions land first, older ones later.
    ordered = feeds.orderBy(F.col("received_at").desc()).collect()
    for i in range(0, len(ordered), 3):
        spark.createDataFrame(ordered[i:i + 3], feeds.schema).coalesce(1) \
             .write.mode("append").parquet(src)
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    first = sorted(rows_of_spark(run_feed_upsert(spark, src, store, ckpt)))
    again = sorted(rows_of_spark(run_feed_upsert(spark, src, store, ckpt)))
    best = {}
    for r in feeds.collect():
        k = (r["project_id"], r["period"])
        if k not in best or (r["received_at"], r["feed_id"]) > (best[k]["received_at"], best[k]["feed_id"]):
            best[k] = r
    want = sorted((p, m, r["feed_id"], r["received_at"]) for (p, m), r in best.items())
    assert first == want and again == want


def test_ticket_stream_does_not_depend_on_batch_split(spark, medium, scratch):
    t = spark.read.parquet(os.path.join(medium, "ticket_exports.parquet"))
    reg = spark.read.parquet(os.path.join(medium, "registry_docs.parquet"))
    idx = email_index(reg)
    src = os.path.join(scratch, "tickets")
    t.repartition(4, "ord").write.mode("overwrite").parquet(src)
    got = rows_of_spark(run_ticket_stream(spark, src, idx, os.path.join(scratch, "cells"),
                                          os.path.join(scratch, "ck"), t.schema.simpleString()[7:-1]
                                          .replace(":", " ")))
    want = rows_of_spark(tickets.ticket_matrix_report(spark, medium))
    assert got == want


# -- blank keys ------------------------------------------------------------------

def test_blank_ids_are_never_matched(spark, small, scratch):
    # Made-up damage: a tenth of the newest contracts and clients lose their IDs.
    blank_some = {"contract_snapshots": lambda d: d.withColumn(
                      "contract_id", F.when(F.col("ord") % 10 == 0, F.lit(" ")).otherwise(F.col("contract_id"))),
                  "subscriber_snapshots": lambda d: d.withColumn(
                      "client_id", F.when(F.col("ord") % 10 == 0, F.lit(" ")).otherwise(F.col("client_id"))),
                  "install_orders": lambda d: d.withColumn(
                      "contract_id", F.when(F.col("ord") % 7 == 0, F.lit("")).otherwise(F.col("contract_id")))}
    copy_tables(spark, small, scratch, ["install_orders", "contract_snapshots", "subscriber_snapshots"], blank_some)
    orders = spark.read.parquet(os.path.join(scratch, "install_orders.parquet"))
    newest = orders.agg(F.max("source_file")).first()[0]
    blank_orders = {r["ord"] for r in orders.filter((F.col("source_file") == newest) & (F.trim("contract_id") == ""))
                    .collect()}
    got = weekly.join_order_context(spark, scratch).collect()
    assert blank_orders
    assert all(r["contract_ord"] is None for r in got if r["order_ord"] in blank_orders)
    assert len([r for r in got if r["order_ord"] in blank_orders]) == len(blank_orders)


# -- validation of monthly documents -------------------------------------------

def _model_docs(spark, models):
    from netledger.plans.monthly import model_documents
    return model_documents(models)


def test_typed_placeholder_checks_equal_a_walk_over_the_json(spark):
    # A made-up model with placeholders at several depths, inside lists and lists of lists.
    rows = [("P1", "2026-01", 1, ({"a": " n/a ", "b": "ok"}, [{"c": "POR DEFINIR", "d": ["x", "No aplica"]}], "N/A hoy")),
            ("P2", "2026-01", 2, ({"a": None, "b": "N/A"}, [], "")),
            ("P3", "2026-02", 3, (None, None, "por definir"))]
    schema = ("project_id string, period string, feed_id bigint, "
              "model struct<s:struct<a:string,b:string>,l:array<struct<c:string,d:array<string>>>,t:string>")
    docs = _model_docs(spark, spark.createDataFrame(rows, schema))
    typed = docs.select("project_id", F.explode(F.array_compact(
        F.expr(V.typed_placeholder_checks_sql("model", docs.schema["model"].dataType)))).alias("v")) \
        .select("project_id", "v.path")
    walked = V.placeholder_hits(spark, docs, ["project_id"]).select("project_id", "path")
    assert sorted(rows_of_spark(typed)) == sorted(rows_of_spark(walked))
    assert sorted(rows_of_spark(typed)) == [("P1", "$.l[0].c"), ("P1", "$.l[0].d[1]"), ("P1", "$.s.a"),
                                            ("P2", "$.s.b"), ("P3", "$.t")]


def test_required_checks_flag_missing_null_blank_and_malformed_items(spark):
    from netledger.plans.validation import _explode, required_checks
    # A made-up document: blank, null and missing required values, and a list with a malformed item.
    body = ('{"periodo": {"anio": 2026, "mes": "  "}, "usuarios": {"total_registrados": 0, "activos": null},'
            ' "pqrs": {"total": 1, "detalle": ["texto", {"usuario_id": "U1", "tipo": "", "fecha_radicado": "x",'
            ' "estado": "Abierta"}]}}')
    docs = spark.createDataFrame([("P", "2026-01", body)], "project_id string, period string, body string") \
                .select("project_id", "period", F.parse_json("body").alias("doc"))
    got = {r["path"] for r in _explode(docs, F.array_compact(required_checks())).collect()}
    assert "$.periodo.mes" in got and "$.usuarios.activos" in got and "$.usuarios.suspendidos" in got
    assert "$.periodo.anio" not in got and "$.usuarios.total_registrados" not in got
    assert "$.pqrs.detalle[0]" in got and "$.pqrs.detalle[1].tipo" in got
    assert "$.pqrs.detalle[1].usuario_id" not in got


def test_gate_counts_every_violation(spark, small):
    from netledger.plans.monthly_report import _docs, validation_gate
    _, projects, docs = _docs(spark, small)
    per_doc = {}
    for r in V.all_violations(spark, docs, projects).collect():
        per_doc[(r["project_id"], r["period"])] = per_doc.get((r["project_id"], r["period"]), 0) + 1
    for r in validation_gate(spark, small).collect():
        assert r["violations"] == per_doc.get((r["project_id"], r["period"]), 0)


def test_gate_blocks_on_the_first_stage(spark, small):
    from netledger.plans.monthly_report import validation_gate
    g = validation_gate(spark, small).collect()
    assert {r["verdict"] for r in g} <= {"pass", "block"}
    assert all((r["verdict"] == "pass") == (r["violations"] == 0) for r in g)
    order = {s: i for i, s in enumerate(V.STAGES)}
    assert all(r["stage"] in order for r in g if r["verdict"] == "block")


def test_weekly_numbering_is_gapless_after_the_last_account(spark, small):
    got = weekly.assign_account_ids(spark, small).orderBy("ord").collect()
    nos = [r["account_no"] for r in got]
    assert nos == list(range(nos[0], nos[0] + len(nos)))
    assert all(r["account_id"] == f"A {r['account_no']:06d}" for r in got)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_streams_read_a_table_of_many_files_and_resume(spark, medium, scratch):
    feeds = spark.read.parquet(os.path.join(medium, "project_feeds.parquet"))
    feeds.repartition(3, "feed_id").write.parquet(os.path.join(scratch, "project_feeds.parquet"))
    want = rows_of_spark(feed_upsert_stream(spark, medium))
    assert want and rows_of_spark(feed_upsert_stream(spark, scratch)) == want
    assert rows_of_spark(feed_upsert_stream(spark, scratch)) == want


def test_placeholder_search_has_no_row_limit(spark, medium):
    # Made-up limit of a few rows in place of Spark's million.
    docs = spark.range(40).selectExpr("id", "parse_json('{\"a\": [\"N/A\", \"x\"]}') AS doc")
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "50")
    try:
        assert V.string_leaves(spark, docs, ["id"]).count() == 80
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)


def test_tickets_are_joined_in_export_order_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(tickets, "RANGE", 3)
    rows = [("A 1", 1, "velocidad", n, f"T{n % 7}" if n % 5 else "", True) for n in range(20)]
    rows += [("A 1", 1, "traslado", 20, "T20", True), ("A 2", 2, "traslado", 21, "T21", False)]
    kept = spark.createDataFrame(rows[::-1], "account_id string, month int, category string, ord long, ticket_no string, kept boolean")
    got = {(r.account_id, r.month, r.category): r.tickets for r in tickets.ticket_lists(kept).collect()}
    assert got == {("A 1", 1, "velocidad"): ", ".join(r[4] for r in rows[:20]), ("A 1", 1, "traslado"): "T20",
                   ("A 1", 1, "pqr"): ", ".join(r[4] for r in rows[:21])}


# -- generated code that the JVM compiles ----------------------------------------

def test_invoices_are_parsed_by_compiled_methods(spark, small, capsys):
    invoices = spark.read.parquet(os.path.join(small, "invoice_rows.parquet"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is only known once it has run
    try:
        billing.billable_invoices(invoices).select(billing.REPORT_FIELDS).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
