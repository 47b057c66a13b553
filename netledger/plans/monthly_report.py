"""Monthly compliance report: models, gate and rendered text.

The newest stored template is in force.  It is split once into its text and
its ``{{name}}`` placeholders, and each project month's values are joined in
between, so a value that looks like a placeholder stays as it is.  A
placeholder without a value becomes a fixed "not available" sentence, so no
raw variable reaches a delivered report.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import fold_key
from netledger.plans import monthly as M
from netledger.plans import validation as V
from netledger.plans.subscribers import premises_by_municipality
from netledger.tables import read_table

PLACEHOLDER = re.compile(r"\{\{\s*(.*?)\s*\}\}")
NOT_AVAILABLE = "Información no disponible para el periodo reportado."

# Spanish month names, January first.
MONTH_NAMES = ["ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
               "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE"]

DEFAULT_AS_OF = dt.date(2026, 4, 30)


NO_PREMISES = "No se registran predios en este estado."
NO_COMPLAINTS = "No se recibieron PQRS en el periodo reportado."
NO_INDICATORS = "Los indicadores no aplican: el proyecto no tiene usuarios activos."
#: How the report names the sections of premises without service.
WITHOUT_SERVICE = {"suspended": "Suspendidos", "ended": "Terminados"}


def template_in_force(templates: DataFrame) -> str:
    """The text of the template saved last."""
    newest = templates.orderBy(F.desc("saved_at"), F.desc("template_id")).select("body").first()
    if newest is None:
        raise ValueError("no report template is stored")
    return newest["body"]


def with_premises(models: DataFrame, premises: DataFrame) -> DataFrame:
    """``models`` with the premises of their project's municipality: a line for each section and stratum."""
    line = F.struct("section", "stratum", "premises")
    lists = premises.groupBy("municipality").agg(F.array_sort(F.collect_list(line)).alias("premises"))
    return models.withColumn("municipality", fold_key(F.col("model.identificacion_proyecto.municipio"))).join(lists, "municipality", "left")


def _lines(items: Column, line, nothing: str) -> Column:
    return F.when(F.coalesce(F.size(items), F.lit(0)) > 0, F.array_join(F.transform(items, line), "\n")).otherwise(nothing)


def _premises_values() -> dict[str, Column]:
    served = F.filter("premises", lambda p: p["section"] == "served")
    others = F.filter("premises", lambda p: p["section"] != "served")
    names = F.create_map(*(F.lit(x) for pair in WITHOUT_SERVICE.items() for x in pair))
    return {"tabla_predios_activos": _lines(served, lambda p: F.format_string("- Estrato %s: %d predios", p["stratum"], p["premises"]), NO_PREMISES),
            "tabla_predios_suspendidos": _lines(others, lambda p: F.format_string("- %s, estrato %s: %d predios", names[p["section"]], p["stratum"], p["premises"]), NO_PREMISES)}


def report_values(as_of: dt.date) -> dict[str, Column]:
    """The value of each known placeholder, from ``period``, ``versions``, ``model`` and ``premises``."""
    model = F.col("model")
    ident, users, inst, quality = model["identificacion_proyecto"], model["usuarios"], model["instalaciones"], model["indicadores_calidad"]
    month_start = F.try_to_date(F.concat(F.col("period"), F.lit("-01")))
    start = F.try_to_date(F.nullif(ident["fecha_contrato"], F.lit("")))
    number = F.when(start.isNull(), F.lit(1)).otherwise(
        F.greatest(F.lit(1), (F.months_between(month_start, F.trunc(start, "month")).cast("int") + 1)))
    lines = F.transform(inst["detalle"], lambda d: F.format_string(
        M.LISTING_LINE_FORMAT, d["usuario_id"], d["fecha_puesta_servicio"], d["cpe_serial"]))
    shown = lambda value, unit: F.coalesce(F.concat(value.cast("string"), F.lit(unit)), F.lit("sin dato"))
    indicators = F.format_string("- Disponibilidad: %s\n- Velocidad de bajada: %s\n- Velocidad de subida: %s", shown(quality["disponibilidad"], " %"),
                                 shown(quality["velocidad_bajada"], " Mbps"), shown(quality["velocidad_subida"], " Mbps"))
    complaint = lambda c: F.format_string("- Usuario: %s | Tipo: %s | Radicado: %s | Estado: %s", *(F.coalesce(c[f], F.lit("sin dato")) for f in ("usuario_id", "tipo", "fecha_radicado", "estado")))
    return {
        "numero_informe": number, "mes": F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(month_start)), "anio": F.year(month_start),
        "version": F.col("versions"), "municipio": ident["municipio"], "departamento": ident["departamento"], "fecha_emision": F.lit(as_of.isoformat()),
        "resumen_ejecutivo": M.summary_text(users["total_registrados"], users["activos"], users["suspendidos"], users["retirados"], inst["total_instaladas"]),
        "tabla_instalaciones": M.listing_text(lines),
        "indicadores_calidad": F.when(quality["aplican"], indicators).otherwise(NO_INDICATORS),
        "tabla_pqrs": _lines(model["pqrs"]["detalle"], complaint, NO_COMPLAINTS),
        **_premises_values(),
    }


def rendered_text(template: str, as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """The report of one row, as ``with_premises`` gives it."""
    values, parts = report_values(as_of), PLACEHOLDER.split(template)
    texts = [F.coalesce(values[part].cast("string"), F.lit("")) if part in values else F.lit(NOT_AVAILABLE) for part in parts[1::2]]
    return F.concat(F.lit(parts[0]), *(c for text, after in zip(texts, parts[2::2]) for c in (text, F.lit(after))))


def _report_inputs(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    """The template in force and the premises of each municipality."""
    tables = (read_table(spark, base_dir, name) for name in ("contract_snapshots", "subscriber_snapshots"))
    return template_in_force(read_table(spark, base_dir, "report_templates")), premises_by_municipality(*tables)


def _docs(spark, base_dir):
    latest = M.latest_feeds(read_table(spark, base_dir, "project_feeds"))
    projects = read_table(spark, base_dir, "projects")
    docs = M.model_documents(M.monthly_models(latest, projects))
    return latest, projects, docs


def validate_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model paths that the latest submission of a project month says nothing about, and where it should have."""
    return V.missing_sections(M.latest_feeds(read_table(spark, base_dir, "project_feeds")))


def validate_required(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, docs = _docs(spark, base_dir)
    return V.validate_required(docs).select("project_id", "period", "rule", "path", "item")


def validate_placeholder_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder strings anywhere inside every submission (not only the latest)."""
    feeds = read_table(spark, base_dir, "project_feeds").select("feed_id", F.try_parse_json("body").alias("doc"))
    return V.placeholder_hits(spark, feeds, ["feed_id"]).select("feed_id", "path", "value")


def validate_conditional(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = M.latest_feeds(read_table(spark, base_dir, "project_feeds"))
    both = latest.select("project_id", "period", *M.user_count_columns(), *M.quality_indicator_columns())
    return both.filter((F.col("activos") == 0) & F.col("applies")).select(
        "project_id", "period", F.lit(V.CONDITIONAL_RULE).alias("rule"))


def validation_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    _, projects, docs = _docs(spark, base_dir)
    return V.validation_gate(spark, docs, projects)


def monthly_documents(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The report text of every project month, by the template in force."""
    template, premises = _report_inputs(spark, base_dir)
    models = M.monthly_models(M.latest_feeds(read_table(spark, base_dir, "project_feeds")), read_table(spark, base_dir, "projects"))
    return with_premises(models, premises).select("project_id", "period", rendered_text(template, as_of).alias("markdown"))


def monthly_compliance_report(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Verdict per project month and the rendered report of every document that passes.

    Model, validation and rendering all read one row per project month, so
    the whole job parses each latest submission once: one shuffle chooses
    the latest submissions, and joins attach their projects and premises.
    """
    template, premises = _report_inputs(spark, base_dir)
    _, _, docs = _docs(spark, base_dir)
    ranked, verdict = V.gate_columns(docs.schema["model"].dataType)
    checked = V.with_mode(with_premises(docs, premises), None).select("project_id", "period", ranked, rendered_text(template, as_of).alias("markdown"))
    return checked.select("project_id", "period", *verdict[:4],
                          F.when(F.size("v") == 0, F.col("markdown")).alias("markdown"))
