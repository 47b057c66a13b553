"""Monthly reports, submissions' structure and payment sheets, by value. All names and figures are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from netledger.plans import monthly, monthly_report

FEED = {"usuarios": [{"estado": "ACTIVO"}, {"estado": "RETIRADO"}], "indicadores": {"disponibilidad": 99.5, "velocidad_bajada": 20.0},
        "instalaciones": [{"id_usuario": "{{mes}}", "fecha_instalacion": "2026-02-03", "cpe": {"serial": "S1"}}],
        "pqrs": [{"id_usuario": "U1", "tipo": "Queja", "fecha_radicado": "2026-02-09", "estado": "Abierta"}, "mal"]}
TEMPLATE = """{{numero_informe}} {{mes}} {{anio}} {{municipio}}
{{tabla_instalaciones}}
{{tabla_predios_activos}}
{{tabla_predios_suspendidos}}
{{indicadores_calidad}}
{{tabla_pqrs}}
{{lecciones_aprendidas}}{{mes}}"""


def moment(text):
    return F.lit(text).cast("timestamp_ntz")


def put_feeds(spark, folder):
    feeds = [(1, "p1", "2026-02", json.dumps(FEED)), (2, "p1", "2026-03", '{"usuarios": [], "pqrs": null, "facturacion": "N/A"}'), (3, "p1", "2026-04", "no json")]
    spark.createDataFrame(feeds, "feed_id long, project_id string, period string, body string").withColumn("received_at", moment("2026-03-01")) \
        .write.parquet(f"{folder}/project_feeds.parquet")


def test_report_follows_the_template_in_force(spark, tmp_path):
    folder = str(tmp_path)
    put_feeds(spark, folder)
    spark.createDataFrame([("p1", "c", "op", "Río Claro", "Sur", "2026-01-15", "estricto")],
                          "project_id string, contract_no string, operator string, municipality string, department string, contract_start string, validation_mode string") \
        .write.parquet(f"{folder}/projects.parquet")
    versions = [(1, "2026-03-01", TEMPLATE), (2, "2026-01-01", "old {{mes}}")]
    spark.createDataFrame(versions, "template_id long, saved_at string, body string").withColumn("saved_at", F.col("saved_at").cast("timestamp_ntz")) \
        .write.parquet(f"{folder}/report_templates.parquet")
    contracts = [(1, "c0", "1", "1", "Habilitado", "3"), (2, "c1", "1.0", "1", "Habilitado", ""), (3, "c1", "2", "2", "HABILITADO", "3"),
                 (4, "c1", "3", "2", "Retirado", ""), (5, "c1", "4", "3", "Habilitado", "1")]
    spark.createDataFrame(contracts, "ord long, source_file string, contract_id string, client_id string, status string, stratum string") \
        .write.parquet(f"{folder}/contract_snapshots.parquet")
    spark.createDataFrame([(1, "s1", "1", "RIO CLARO "), (2, "s1", "2", "Río Claro"), (3, "s1", "3", "Otra")], "ord long, source_file string, client_id string, city string") \
        .write.parquet(f"{folder}/subscriber_snapshots.parquet")
    found = {r.period: r.markdown for r in monthly_report.monthly_documents(spark, folder).collect()}
    assert found["2026-02"] == """2 FEBRERO 2026 Río Claro
- Usuario: {{mes}} | Fecha: 2026-02-03 | Serial CPE: S1
- Estrato 3: 2 predios
- Terminados, estrato PENDIENTE: 1 predios
- Disponibilidad: 99.5 %
- Velocidad de bajada: 20.0 Mbps
- Velocidad de subida: sin dato
- Usuario: U1 | Tipo: Queja | Radicado: 2026-02-09 | Estado: Abierta
Información no disponible para el periodo reportado.FEBRERO"""
    assert monthly_report.NO_COMPLAINTS in found["2026-03"] and monthly_report.NO_INDICATORS in found["2026-03"]
    assert monthly_report.monthly_compliance_report(spark, folder).count() == 3


def test_sections_that_a_submission_lacks(spark, tmp_path):
    put_feeds(spark, str(tmp_path))
    found = {}
    for row in monthly_report.validate_structure(spark, str(tmp_path)).collect():
        found.setdefault(row.period, {})[row.rule] = row.found
    assert found["2026-02"] == {"inventario_cpe": None, "servicio.usuarios_fuera_servicio": None, "facturacion": None}
    assert found["2026-03"] == {"instalaciones": None, "inventario_cpe": None, "servicio.usuarios_fuera_servicio": None, "indicadores_calidad": None,
                                "pqrs": "VOID", "facturacion": "STRING"}
    assert len(found["2026-04"]) == 7


def test_model_skips_items_that_are_no_objects(spark, tmp_path):
    body = {"inventario_cpe": ["mal", {"serial": "S1"}, None], "servicio": {"incidentes": [3, {"usuario_id": "U1"}]}, "pqrs": ["mal"]}
    feeds = spark.createDataFrame([(1, "p1", "2026-02", json.dumps(body))], "feed_id long, project_id string, period string, body string")
    projects = spark.createDataFrame([("p1", "c", "op", "m", "d", "2026-01-15", "estricto")], "project_id string, contract_no string, operator string, "
                                     "municipality string, department string, contract_start string, validation_mode string")
    model = monthly.monthly_models(monthly.latest_feeds(feeds.withColumn("received_at", moment("2026-03-01"))), projects).first().model
    assert [d.serial for d in model.inventario_cpe.detalle] == ["S1"]
    assert [o.usuario_id for o in model.servicio.usuarios_fuera_servicio] == ["U1"]
    assert (model.pqrs.total, model.pqrs.detalle) == (1, [])
