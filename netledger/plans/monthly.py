"""Monthly compliance model, validation and report text per project and month.

Operators of a subsidised-connectivity programme submit one free-form JSON
document per project and month (and may resubmit).  The job keeps the latest
submission of each project month, derives each section of the compliance
model from it as ordinary tables (users by status, installations, device
inventory, outages, complaints, quality indicators, billing), nests them into
one model row per project month, validates the models against the rule tree
and renders the report text of the documents that pass.

Submissions are parsed into ``VARIANT`` values, which keep the difference
between an absent key and a JSON null, and every list is exploded into a
long table first; nesting happens last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.functions.sqltext import q, strip_sql
from netledger.functions.text import blank, strip
from netledger.tables import read_table

USER_STATES = {"activos": "ACTIVO", "suspendidos": "SUSPENDIDO", "retirados": "RETIRADO",
               "sustitutos": "SUSTITUTO", "pendientes_instalacion": "PENDIENTE_INSTALACION"}
DEVICE_STATES = {"disponible": "DISPONIBLE", "instalado": "INSTALADO", "retirado": "RETIRADO"}

NO_INSTALLATIONS = "No se realizaron instalaciones en el periodo reportado."
PHASE_IMPLEMENTATION = "El proyecto se encuentra en fase de implementación y alistamiento operativo."
PHASE_OPERATIONAL = "El proyecto se encuentra en fase operativa con usuarios activos."


def vget(v, path: str, type_: str = "string") -> Column:
    c = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(c, path, type_)


def _present(c: Column) -> Column:
    return c.isNotNull() & (strip(c) != "")


def _or_blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _n(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


# Per-document section expressions as Spark SQL text over the parsed
# submission ``doc`` (see ``netledger.functions.sqltext``).

def _get(x: str, path: str, type_: str = "string") -> str:
    return f"try_variant_get({x}, {q(path)}, {q(type_)})"


def _present_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND {strip_sql(x)} <> '')"


def _blank_sql(x: str) -> str:
    return f"coalesce({x}, '')"


def _count_sql(arr: str) -> str:
    """Items of a list, 0 when it is absent or not a list."""
    return f"CAST(greatest(coalesce(size({arr}), 0), 0) AS BIGINT)"


def _list_sql(path: str) -> str:
    return _get("doc", path, "array<variant>")


def _with_state_sql(path: str, state: str) -> str:
    return _count_sql(f"filter({_list_sql(path)}, x -> {_get('x', '$.estado')} = {q(state)})")


def _numbered_sql(path: str) -> str:
    """Items of the list at ``path`` with their 0-based position: ``array<struct<i, v>>``."""
    return f"transform({_list_sql(path)}, (v, i) -> named_struct('i', i, 'v', v))"


def _objects_sql(path: str) -> str:
    """The numbered items of the list at ``path`` that are objects; others say nothing about a device, outage or complaint."""
    return f"filter({_numbered_sql(path)}, e -> startswith(schema_of_variant(e.v), 'OBJECT'))"


def _struct_sql(fields: dict) -> str:
    return "named_struct(" + ", ".join(f"{q(k)}, {v}" for k, v in fields.items()) + ")"


def user_count_columns() -> list:
    """Users in total and by exact status (``ACTIVO`` counts, ``activo`` does not)."""
    return ([F.expr(_count_sql(_list_sql("$.usuarios"))).alias("total")]
            + [F.expr(_with_state_sql("$.usuarios", state)).alias(name) for name, state in USER_STATES.items()])


def device_count_columns() -> list:
    return [F.expr(_with_state_sql("$.inventario_cpe", state)).alias(name) for name, state in DEVICE_STATES.items()]


def complaint_count_columns() -> list:
    pqrs = _list_sql("$.pqrs")
    return [F.expr(_count_sql(pqrs)).alias("total"),
            F.expr(_count_sql(f"filter({pqrs}, x -> startswith(schema_of_variant(x), 'OBJECT'))")).alias("detailed")]


def _documented_installations_sql() -> str:
    kept = " AND ".join(_present_sql(_get("e.v", p)) for p in ("$.id_usuario", "$.fecha_instalacion", "$.cpe.serial"))
    return f"filter({_numbered_sql('$.instalaciones')}, e -> {kept})"


def _installation_items_sql() -> str:
    v = "e.v"
    item = _struct_sql({
        "usuario_id": _get(v, "$.id_usuario"), "ubicacion_predio": _blank_sql(_get(v, "$.direccion")),
        "municipio": _blank_sql(_get(v, "$.municipio")), "fecha_puesta_servicio": _get(v, "$.fecha_instalacion"),
        "cpe_serial": _get(v, "$.cpe.serial"), "cpe_marca": _blank_sql(_get(v, "$.cpe.marca")),
        "cpe_modelo": _blank_sql(_get(v, "$.cpe.modelo")),
        "contrato_prestacion_servicios": _struct_sql({"archivo": _get(v, "$.documentos.contrato_servicio"),
                                                      "formato": "'PDF'"}),
        "declaracion_juramentada": _struct_sql({"archivo": _get(v, "$.documentos.declaracion_juramentada"),
                                                "formato": "'PDF'"}),
        "soporte_puesta_servicio": _struct_sql({
            "archivos": f"coalesce({_get(v, '$.documentos.soporte_instalacion', 'array<string>')}, "
                        f"CAST(array() AS array<string>))",
            "tipo": "'evidencia_tecnica'"}),
    })
    return f"transform({_documented_installations_sql()}, e -> {item})"


def _first_present_sql(v: str, a: str, b: str) -> str:
    x, y = _get(v, a), _get(v, b)
    return f"CASE WHEN {_present_sql(x)} THEN {x} ELSE {_blank_sql(y)} END"


def _inventory_items_sql() -> str:
    v = "e.v"
    item = _struct_sql({
        "serial": _first_present_sql(v, "$.serial", "$.numero_serie"), "marca": _blank_sql(_get(v, "$.marca")),
        "modelo": _blank_sql(_get(v, "$.modelo")), "estado": _blank_sql(_get(v, "$.estado")),
        "fecha_asignacion": _first_present_sql(v, "$.fecha_asignacion", "$.fecha_instalacion")})
    return f"transform({_objects_sql('$.inventario_cpe')}, e -> {item})"


def _outage_items_sql() -> str:
    v = "e.v"
    item = _struct_sql({
        "usuario_id": f"coalesce({_get(v, '$.id_usuario')}, {_get(v, '$.usuario_id')}, '')",
        "fecha_inicio": _blank_sql(_get(v, "$.fecha_inicio")), "fecha_fin": _blank_sql(_get(v, "$.fecha_fin")),
        "duracion_horas": _get(v, "$.duracion_horas", "double"), "causa": _blank_sql(_get(v, "$.causa"))})
    return f"transform({_objects_sql('$.servicio.incidentes')}, e -> {item})"


def _complaint_items_sql() -> str:
    v = "e.v"
    item = _struct_sql({
        "usuario_id": f"coalesce({_get(v, '$.id_usuario')}, {_get(v, '$.usuario_id')})",
        "tipo": _get(v, "$.tipo"), "fecha_radicado": _get(v, "$.fecha_radicado"), "estado": _get(v, "$.estado")})
    return f"transform({_objects_sql('$.pqrs')}, e -> {item})"


# --------------------------------------------------------------------------
# Latest submissions
# --------------------------------------------------------------------------

def latest_feeds(feeds: DataFrame) -> DataFrame:
    """Latest submission per (project, period), its body parsed, and the version count.

    One window over each project month ranks the submissions and counts
    them, so the choice and the count share one shuffle; the body is parsed
    only for the chosen submission.
    """
    w = Window.partitionBy("project_id", "period")
    ranked = feeds.select(
        "project_id", "period", "feed_id", "received_at", "body",
        F.row_number().over(w.orderBy(F.col("received_at").desc(), F.col("feed_id").desc())).alias("__rn"),
        F.count(F.lit(1)).over(w).alias("versions"))
    return ranked.filter(F.col("__rn") == 1).select(
        "project_id", "period", "feed_id", "received_at", "versions", F.try_parse_json("body").alias("doc"))


def _items(latest: DataFrame, path: str) -> DataFrame:
    arr = vget("doc", path, "array<variant>")
    return latest.select("project_id", "period", "feed_id", F.posexplode(arr).alias("item_no", "item")) \
                 .withColumn("item_no", F.col("item_no").cast("int"))


# --------------------------------------------------------------------------
# Sections
# --------------------------------------------------------------------------



def user_status_counts(latest: DataFrame) -> DataFrame:
    return latest.select("project_id", "period", *user_count_columns())


def inventory_status_counts(latest: DataFrame) -> DataFrame:
    return latest.select("project_id", "period", *device_count_columns())


def installation_details(latest: DataFrame) -> DataFrame:
    """Documented installations: user, date and device serial all present and non-blank."""
    it = _items(latest, "$.instalaciones")
    uid, date, serial = vget("item", "$.id_usuario"), vget("item", "$.fecha_instalacion"), vget("item", "$.cpe.serial")
    kept = it.filter(_present(uid) & _present(date) & _present(serial))
    return kept.select(
        "project_id", "period", "item_no", uid.alias("id_usuario"), date.alias("fecha_instalacion"),
        serial.alias("serial"), _or_blank(vget("item", "$.cpe.marca")).alias("marca"),
        _or_blank(vget("item", "$.cpe.modelo")).alias("modelo"),
        _n(vget("item", "$.documentos.soporte_instalacion", "array<variant>")).cast("int").alias("evidence_files"),
        _or_blank(vget("item", "$.direccion")).alias("direccion"),
        _or_blank(vget("item", "$.municipio")).alias("municipio"),
        vget("item", "$.documentos.contrato_servicio").alias("contrato_servicio"),
        vget("item", "$.documentos.declaracion_juramentada").alias("declaracion_juramentada"),
        vget("item", "$.documentos.soporte_instalacion", "array<string>").alias("soporte_instalacion"))


def inventory_details(latest: DataFrame) -> DataFrame:
    it = _items(latest, "$.inventario_cpe")

    def first_present(a, b):
        x, y = vget("item", a), vget("item", b)
        return F.when(_present(x), x).otherwise(_or_blank(y))

    return it.select("project_id", "period", "item_no",
                     first_present("$.serial", "$.numero_serie").alias("serial"),
                     _or_blank(vget("item", "$.marca")).alias("marca"),
                     _or_blank(vget("item", "$.modelo")).alias("modelo"),
                     _or_blank(vget("item", "$.estado")).alias("estado"),
                     first_present("$.fecha_asignacion", "$.fecha_instalacion").alias("assigned"))


def outage_details(latest: DataFrame) -> DataFrame:
    it = _items(latest, "$.servicio.incidentes")
    return it.select("project_id", "period", "item_no",
                     F.coalesce(vget("item", "$.id_usuario"), vget("item", "$.usuario_id"), F.lit("")).alias("user"),
                     _or_blank(vget("item", "$.fecha_inicio")).alias("start"),
                     _or_blank(vget("item", "$.fecha_fin")).alias("end"),
                     vget("item", "$.duracion_horas", "double").alias("hours"),
                     _or_blank(vget("item", "$.causa")).alias("cause"))




def complaint_details(latest: DataFrame) -> DataFrame:
    return latest.select("project_id", "period", *complaint_count_columns())




def quality_indicator_columns() -> list:
    """``applies`` and the three indicators of a submission (null unless it has active users)."""
    applies = f"({_with_state_sql('$.usuarios', USER_STATES['activos'])} > 0)"

    def ind(name):
        return F.expr(f"CASE WHEN {applies} THEN {_get('doc', '$.indicadores.' + name, 'double')} END")

    return [F.expr(applies).alias("applies"), ind("disponibilidad").alias("availability"),
            ind("velocidad_bajada").alias("download"), ind("velocidad_subida").alias("upload")]


def quality_indicators(latest: DataFrame) -> DataFrame:
    return latest.select("project_id", "period", *quality_indicator_columns())


def billing_section_columns() -> list:
    """The billing section of a submission with its defaults (the month's own period, zeros)."""
    fac = _get("doc", "$.facturacion", "variant")
    is_obj = f"coalesce(startswith(schema_of_variant({fac}), 'OBJECT'), false)"
    periodo = _get(fac, "$.periodo")
    billed = f"CASE WHEN {is_obj} AND {_present_sql(periodo)} THEN {periodo} ELSE period END"
    users = f"CAST(CASE WHEN {is_obj} THEN coalesce({_get(fac, '$.usuarios_facturados', 'bigint')}, 0) ELSE 0 END AS BIGINT)"
    total = f"CAST(CASE WHEN {is_obj} THEN coalesce({_get(fac, '$.valor_total', 'double')}, 0D) ELSE 0D END AS DOUBLE)"
    return [F.expr(billed).alias("billed_period"), F.expr(users).alias("users_billed"),
            F.expr(total).alias("total_value")]


def billing_section(latest: DataFrame) -> DataFrame:
    return latest.select("project_id", "period", *billing_section_columns())


# The executive summary sentence: users in total, active, suspended and
# withdrawn, then installations; followed by the project's phase.
SUMMARY_FORMAT = ("Durante el periodo reportado se registran %d usuarios en el sistema, de los cuales %d se "
                  "encuentran activos, %d suspendidos y %d retirados. Se realizaron %d instalaciones en el periodo. ")
# One bullet of the installation list: user, date and device serial.
LISTING_LINE_FORMAT = "- Usuario: %s | Fecha: %s | Serial CPE: %s"


def summary_text(total, active, suspended, withdrawn, installations) -> Column:
    phase = F.when(active == 0, F.lit(PHASE_IMPLEMENTATION)).otherwise(F.lit(PHASE_OPERATIONAL))
    return F.concat(F.format_string(SUMMARY_FORMAT, total, active, suspended, withdrawn, installations), phase)


def executive_summaries(counts: DataFrame, installs: DataFrame) -> DataFrame:
    n_inst = installs.groupBy("project_id", "period").agg(F.count(F.lit(1)).alias("installations"))
    c = counts.join(n_inst, ["project_id", "period"], "left").fillna(0, ["installations"])
    text = summary_text(F.col("total"), F.col("activos"), F.col("suspendidos"), F.col("retirados"),
                        F.col("installations"))
    return c.select("project_id", "period", text.alias("summary"))


def listing_text(lines: Column) -> Column:
    """Bullets joined by new lines, or the fixed sentence when there are none (``lines`` null or empty)."""
    return F.when(F.coalesce(F.size(lines), F.lit(0)) <= 0, F.lit(NO_INSTALLATIONS)) \
            .otherwise(F.array_join(lines, "\n"))


def installation_listings(latest: DataFrame, installs: DataFrame) -> DataFrame:
    line = F.format_string(LISTING_LINE_FORMAT, "id_usuario", "fecha_instalacion", "serial")
    lines = installs.groupBy("project_id", "period").agg(
        F.array_sort(F.collect_list(F.struct("item_no", line.alias("line")))).alias("lines"))
    out = latest.select("project_id", "period").join(lines, ["project_id", "period"], "left")
    return out.select("project_id", "period", listing_text(F.transform("lines", lambda x: x["line"])).alias("listing"))


# --------------------------------------------------------------------------
# Model
# --------------------------------------------------------------------------

def monthly_models(latest: DataFrame, projects: DataFrame) -> DataFrame:
    """One nested compliance model per (project, period), defaults kept for untouched sections.

    A model depends only on its own submission and its project, so it is
    built in one projection over each latest submission: counts and
    sections are expressions on the parsed document, lists are filtered and
    reshaped with higher-order functions (keeping each item's position), and
    the project row is the only join.  The output also carries ``versions``
    and the project's ``validation_mode`` for the report and the gate.
    """
    sections = latest.select(
        "project_id", "period", "feed_id", "versions", "doc",
        *user_count_columns(), *device_count_columns(),
        F.expr(_count_sql(_list_sql("$.pqrs"))).alias("pqr_total"),
        F.expr(_count_sql(_documented_installations_sql())).alias("n_inst"),
        F.expr(_installation_items_sql()).alias("inst_detail"),
        F.expr(_inventory_items_sql()).alias("inv_detail"),
        F.expr(_outage_items_sql()).alias("outages"),
        F.expr(_complaint_items_sql()).alias("pqr_detail"),
        *quality_indicator_columns(),
        *billing_section_columns(),
    )
    keys = ["project_id", "period"]
    m = sections.join(projects.select("project_id", "contract_no", "contract_start", "operator", "municipality",
                                      "department", "validation_mode"), "project_id", "left")
    schema = {f.name: f.dataType.simpleString() for f in m.schema.fields}

    def arr(c, t):
        return F.coalesce(F.col(c), F.array().cast(t))

    month_start = F.try_to_date(F.concat(F.col("period"), F.lit("-01")))
    empty = F.array().cast("array<string>")
    model = F.struct(
        F.struct(F.year(month_start).alias("anio"), F.month(month_start).alias("mes"),
                 F.date_format(month_start, "yyyy-MM-dd").alias("fecha_inicio"),
                 F.date_format(F.last_day(month_start), "yyyy-MM-dd").alias("fecha_fin")).alias("periodo"),
        F.struct(_or_blank(F.col("contract_no")).alias("contrato"), _or_blank(F.col("contract_start")).alias("fecha_contrato"),
                 _or_blank(F.col("operator")).alias("operador"), F.col("project_id").alias("codigo_proyecto"),
                 _or_blank(F.col("municipality")).alias("municipio"),
                 _or_blank(F.col("department")).alias("departamento")).alias("identificacion_proyecto"),
        F.struct(F.col("total").alias("total_registrados"),
                 *[F.col(k).alias(k) for k in USER_STATES]).alias("usuarios"),
        F.struct(F.coalesce("n_inst", F.lit(0)).cast("bigint").alias("total_instaladas"),
                 arr("inst_detail", schema["inst_detail"]).alias("detalle")).alias("instalaciones"),
        empty.alias("predios_activos"),
        empty.alias("predios_suspendidos_retirados"),
        F.struct(F.col("disponible").alias("total_disponible"), F.col("instalado").alias("total_instalado"),
                 F.col("retirado").alias("total_retirado"),
                 arr("inv_detail", schema["inv_detail"]).alias("detalle")).alias("inventario_cpe"),
        F.struct(arr("outages", schema["outages"]).alias("usuarios_fuera_servicio")).alias("servicio"),
        F.struct(F.col("applies").alias("aplican"), F.col("availability").alias("disponibilidad"),
                 F.col("download").alias("velocidad_bajada"), F.col("upload").alias("velocidad_subida")).alias("indicadores_calidad"),
        F.struct(F.col("pqr_total").alias("total"),
                 arr("pqr_detail", schema["pqr_detail"]).alias("detalle")).alias("pqrs"),
        F.struct(F.lit(0).alias("equipo_cpe"), F.lit(0).alias("instalacion"), F.lit(0).alias("mantenimiento"),
                 F.lit(0).alias("total")).alias("compensaciones"),
        F.struct(F.col("billed_period").alias("periodo"), F.col("users_billed").alias("usuarios_facturados"),
                 F.col("total_value").alias("valor_total")).alias("facturacion"),
        empty.alias("hitos"), empty.alias("obligaciones_contractuales"), empty.alias("riesgos"),
        F.struct(F.lit(False).alias("aplica"), F.lit(0).alias("trafico_mes_gb"),
                 F.lit("").alias("observaciones")).alias("consumo_internexa"),
    )
    return m.select(*keys, "feed_id", "versions", "validation_mode", model.alias("model"))


def model_documents(models: DataFrame) -> DataFrame:
    """Models as JSON text and as ``VARIANT`` (nulls kept as JSON nulls, not dropped)."""
    js = F.to_json("model", {"ignoreNullFields": "false"})
    return models.select("*", js.alias("json"), F.parse_json(js).alias("doc"))


# --------------------------------------------------------------------------
# Jobs over a folder of input tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------

def _latest(spark, base):
    return latest_feeds(read_table(spark, base, "project_feeds"))


def latest_project_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(spark, base_dir).select("project_id", "period", "feed_id", "versions")


def user_status_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_status_counts(_latest(spark, base_dir))


def inventory_status_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory_status_counts(_latest(spark, base_dir))


def installation_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return installation_details(_latest(spark, base_dir)).select(
        "project_id", "period", "item_no", "id_usuario", "fecha_instalacion", "serial", "marca", "modelo",
        "evidence_files")


def inventory_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inventory_details(_latest(spark, base_dir))


def outage_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outage_details(_latest(spark, base_dir))


def complaint_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_details(_latest(spark, base_dir))


def quality_indicators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_indicators(_latest(spark, base_dir))


def billing_section_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_section(_latest(spark, base_dir))


def executive_summaries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = _latest(spark, base_dir)
    return executive_summaries(user_status_counts(latest), installation_details(latest))


def installation_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = _latest(spark, base_dir)
    return installation_listings(latest, installation_details(latest))


def monthly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested compliance model per project month (``model`` struct column)."""
    return monthly_models(_latest(spark, base_dir), read_table(spark, base_dir, "projects")).select(
        "project_id", "period", "feed_id", "model")
