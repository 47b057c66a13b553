"""Validation of monthly compliance documents against the programme's rule tree.

Instead of stopping at the first fault of one document, every check scans a
whole table of documents and returns violations
``(project_id, period, stage, rule, path)``.  The gate then orders each
document's violations by stage (structure, validation mode, required
fields, placeholder text, conditional rules), rule position and path, and
blocks the document on the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netledger.functions.sqltext import q, strip_sql
from netledger.functions.text import strip

REQUIRED = {"obligatorio": True}


def _list(**fields):
    return {"_tipo": "lista", "campos": {k: REQUIRED for k in fields}}


# The programme's rule tree: sections, their required fields, and list
# sections whose items need the listed fields.  Metadata keys start with
# an underscore.
RULE_TREE = {
    "periodo": {"anio": REQUIRED, "mes": REQUIRED},
    "identificacion_proyecto": {"contrato": REQUIRED, "municipio": REQUIRED, "departamento": REQUIRED},
    "usuarios": {"total_registrados": REQUIRED, "activos": REQUIRED, "suspendidos": REQUIRED,
                 "retirados": REQUIRED, "sustitutos": REQUIRED, "pendientes_instalacion": REQUIRED},
    "instalaciones": {
        "total_instaladas": REQUIRED,
        "detalle": _list(usuario_id=1, ubicacion_predio=1, municipio=1, fecha_puesta_servicio=1,
                         cpe_serial=1, cpe_marca=1, cpe_modelo=1),
    },
    "inventario_cpe": {
        "total_disponible": REQUIRED, "total_instalado": REQUIRED, "total_retirado": REQUIRED,
        "detalle": _list(serial=1, marca=1, modelo=1, estado=1, fecha_asignacion=1),
    },
    "servicio": {
        "usuarios_fuera_servicio": _list(usuario_id=1, fecha_inicio=1, fecha_fin=1, duracion_horas=1, causa=1),
    },
    "indicadores_calidad": {"aplican": REQUIRED},
    "pqrs": {"total": REQUIRED, "detalle": _list(usuario_id=1, tipo=1, fecha_radicado=1, estado=1)},
    "facturacion": {"periodo": REQUIRED, "usuarios_facturados": REQUIRED, "valor_total": REQUIRED},
    "compensaciones": {"total": REQUIRED},
    "hitos": _list(nombre=1, meta_acumulada=1, ejecutado=1, porcentaje_cumplimiento=1, estado=1),
    "obligaciones_contractuales": _list(obligacion=1, estado=1, descripcion_avance=1),
    "riesgos": _list(categoria=1, descripcion=1, impacto=1, plan_mitigacion=1),
    "consumo_internexa": {"aplica": REQUIRED},
}

# Placeholder texts that may not stand for a value (compared stripped, upper-cased).
PLACEHOLDERS = ["N/A", "NO APLICA", "POR DEFINIR"]

STRICT_MODE = "estricto"

STAGES = ["structure", "mode", "required", "placeholder", "conditional"]


def _is_list_rule(node) -> bool:
    return isinstance(node, dict) and node.get("_tipo") == "lista"


def structure_paths(tree: dict = RULE_TREE, prefix: str = "") -> list:
    """Every rule path, list containers included, fields inside lists excluded."""
    out = []
    for key, node in tree.items():
        if key.startswith("_"):
            continue
        path = f"{prefix}.{key}" if prefix else key
        out.append(path)
        if isinstance(node, dict) and not _is_list_rule(node) and node is not REQUIRED:
            out += structure_paths(node, path)
    return out


def required_rules(tree: dict = RULE_TREE, prefix: str = "") -> list:
    """``(path, None)`` for required fields and ``(path, [fields])`` for list rules, in tree order."""
    out = []
    for key, node in tree.items():
        if key.startswith("_"):
            continue
        path = f"{prefix}.{key}" if prefix else key
        if node is REQUIRED or (isinstance(node, dict) and node.get("obligatorio")):
            out.append((path, None))
        elif _is_list_rule(node):
            out.append((path, [k for k, v in node["campos"].items() if v.get("obligatorio")]))
        elif isinstance(node, dict):
            out += required_rules(node, path)
    return out


# The checks below are generated as Spark SQL expression text and parsed
# once per check group: a rule tree of this size expands to thousands of
# expression nodes, and assembling them one Python call at a time would
# cost more than running the checks.

_VIOLATION_TYPE = "struct<stage:string,rule:string,path:string,position:int,item:int>"


def _violation(stage: str, rule: str, path_sql: str, position: int, item_sql: str = "-1") -> str:
    return (f"named_struct('stage', {q(stage)}, 'rule', {q(rule)}, 'path', {path_sql}, "
            f"'position', {position}, 'item', CAST({item_sql} AS INT))")


def _when(cond: str, violation: str) -> str:
    return f"CASE WHEN {cond} THEN {violation} END"


def _no_violations_sql() -> str:
    return f"CAST(array() AS array<{_VIOLATION_TYPE}>)"




def _fails_required(v: str) -> str:
    """Missing, JSON null, or blank text; ``0``, ``false`` and ``[]`` pass."""
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"({v} IS NULL OR is_variant_null({v}) "
            f"OR (schema_of_variant({v}) = 'STRING' AND {strip_sql(text)} = ''))")


def _explode(docs: DataFrame, arr: Column) -> DataFrame:
    return docs.select("project_id", "period", F.explode(arr).alias("v")).select("project_id", "period", "v.*")


def structure_checks_sql(doc: str = "doc") -> str:
    """Violations of one document: rule paths it lacks (a JSON null counts as present)."""
    checks = [_when(f"try_variant_get({doc}, {q('$.' + p)}, 'variant') IS NULL",
                    _violation("structure", p, q("$." + p), i))
              for i, p in enumerate(structure_paths())]
    return f"array({', '.join(checks)})"


def structure_checks(doc: str = "doc") -> Column:
    return F.expr(structure_checks_sql(doc))


def validate_structure(docs: DataFrame) -> DataFrame:
    """Rule paths absent from each document."""
    return _explode(docs, F.array_compact(structure_checks()))


# The sections that operators submit: the model path that each one fills, and
# its kind in the submission.
SUBMITTED = [
    ("usuarios", "$.usuarios", "ARRAY"),
    ("instalaciones", "$.instalaciones", "ARRAY"),
    ("inventario_cpe", "$.inventario_cpe", "ARRAY"),
    ("servicio.usuarios_fuera_servicio", "$.servicio.incidentes", "ARRAY"),
    ("indicadores_calidad", "$.indicadores", "OBJECT"),
    ("pqrs", "$.pqrs", "ARRAY"),
    ("facturacion", "$.facturacion", "OBJECT"),
]


def missing_sections(latest: DataFrame) -> DataFrame:
    """``project_id, period, rule, path, found`` of each section that a submission lacks.

    The model has defaults for such sections, so its own structure doesn't
    show them.  ``found`` tells what stands there instead: nothing, a JSON
    null (``VOID``) or a value of another kind.  A submission that isn't
    JSON lacks them all.
    """
    sections = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(path).alias("path"), F.lit(kind).alias("kind"),
                                  F.schema_of_variant(F.try_variant_get("doc", path, "variant")).alias("found")) for rule, path, kind in SUBMITTED))
    rows = latest.select("project_id", "period", F.inline(sections))
    return rows.where(~F.coalesce(F.startswith("found", "kind"), F.lit(False))).select("project_id", "period", "rule", "path", "found")


def _item_checks_sql(path: str, fields: list, position: int) -> str:
    """Checks of one list item (an object with the required fields), as a SQL lambda."""
    is_obj = "startswith(schema_of_variant(__item), 'OBJECT')"
    out = [_when(f"NOT {is_obj}",
                 _violation("required", path, f"format_string({q('$.' + path + '[%d]')}, __k)", position, "__k"))]
    for f in fields:
        fv = f"try_variant_get(__item, {q('$.' + f)}, 'variant')"
        out.append(_when(f"{is_obj} AND {_fails_required(fv)}",
                         _violation("required", f"{path}.{f}", f"format_string({q('$.' + path + '[%d].' + f)}, __k)",
                                    position, "__k")))
    return f"(__item, __k) -> array({', '.join(out)})"


def required_checks_sql(doc: str = "doc") -> str:
    """Violations of one document's required values, all rules in one pass.

    List rules check their items with higher-order functions instead of a
    separate explode per list.
    """
    checks = []
    for i, (path, fields) in enumerate(required_rules()):
        if fields is None:
            v = f"try_variant_get({doc}, {q('$.' + path)}, 'variant')"
            checks.append(f"array({_when(_fails_required(v), _violation('required', path, q('$.' + path), i))})")
            continue
        items = f"try_variant_get({doc}, {q('$.' + path)}, 'array<variant>')"
        checks.append(f"array({_when(f'{items} IS NULL', _violation('required', path, q('$.' + path), i))})")
        checks.append(f"flatten(coalesce(transform({items}, {_item_checks_sql(path, fields, i)}), "
                      f"CAST(array() AS array<array<{_VIOLATION_TYPE}>>)))")
    return f"concat({', '.join(checks)})"


def required_checks(doc: str = "doc") -> Column:
    return F.expr(required_checks_sql(doc))


def validate_required(docs: DataFrame) -> DataFrame:
    """Required values that are missing, null or blank, list items included."""
    return _explode(docs, F.array_compact(required_checks()))


def string_leaves(spark: SparkSession, docs: DataFrame, key_cols: list, doc_col: str = "doc") -> DataFrame:
    """Every string value at any depth with its JSON path (``$``, ``.name``, ``[i]``).

    A recursive query walks objects and arrays level by level; each level is
    an ordinary distributed ``LATERAL variant_explode``.
    """
    keys = ", ".join(key_cols)
    nkeys = ", ".join(f"n.{k}" for k in key_cols)
    q = f"""
    WITH RECURSIVE nodes({keys}, path, node) AS (
      SELECT {keys}, '$', {doc_col} FROM {{docs}}
      UNION ALL
      SELECT {nkeys},
             CASE WHEN e.key IS NOT NULL THEN concat(n.path, '.', e.key)
                  ELSE concat(n.path, '[', CAST(e.pos AS STRING), ']') END,
             e.value
      FROM nodes n, LATERAL variant_explode(n.node) AS e
    )
    SELECT {keys}, path, variant_get(node, '$', 'string') AS value
    FROM (SELECT * FROM nodes LIMIT ALL) WHERE schema_of_variant(node) = 'STRING'
    """
    return spark.sql(q, docs=docs.select(*key_cols, doc_col))


def placeholder_hits(spark: SparkSession, docs: DataFrame, key_cols: list, doc_col: str = "doc") -> DataFrame:
    leaves = string_leaves(spark, docs, key_cols, doc_col)
    return leaves.filter(F.upper(strip("value")).isin(*PLACEHOLDERS))


PLACEHOLDER_RULE = "texto_generico_prohibido"


def typed_placeholder_checks_sql(value: str, dtype: T.DataType, path: str = "'$'", depth: int = 0) -> str:
    """Placeholder violations among the string leaves of a typed (struct) value.

    The model's schema is known when the plan is built, so its string leaves
    are enumerated from the schema -- struct members by name, list items
    with ``transform`` and their index -- and checked in one projection,
    with the same ``$.name[i]`` paths a walk over the JSON would report.
    """
    if isinstance(dtype, T.StringType):
        hit = f"upper({strip_sql(value)}) IN ({', '.join(q(p) for p in PLACEHOLDERS)})"
        return f"array({_when(hit, _violation('placeholder', PLACEHOLDER_RULE, path, 0))})"
    if isinstance(dtype, T.StructType):
        parts = [typed_placeholder_checks_sql(f"{value}.`{f.name}`", f.dataType,
                                              f"concat({path}, {q('.' + f.name)})", depth) for f in dtype.fields]
        return f"concat({', '.join(parts)})" if parts else _no_violations_sql()
    if isinstance(dtype, T.ArrayType):
        x, i = f"__x{depth}", f"__i{depth}"
        inner = typed_placeholder_checks_sql(x, dtype.elementType, f"concat({path}, '[', CAST({i} AS STRING), ']')",
                                             depth + 1)
        return f"coalesce(flatten(transform({value}, ({x}, {i}) -> {inner})), {_no_violations_sql()})"
    return _no_violations_sql()


def validate_placeholder_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    hits = placeholder_hits(spark, docs, ["project_id", "period"])
    return hits.select("project_id", "period", F.lit("placeholder").alias("stage"),
                       F.lit(PLACEHOLDER_RULE).alias("rule"), "path",
                       F.lit(0).alias("position"), F.lit(-1).alias("item"))


CONDITIONAL_RULE = "indicators_without_active_users"


def conditional_checks_sql(doc: str = "doc") -> str:
    """Quality indicators may not apply while there are no active users."""
    cond = (f"try_variant_get({doc}, '$.usuarios.activos', 'bigint') = 0 "
            f"AND try_variant_get({doc}, '$.indicadores_calidad.aplican', 'boolean') = true")
    return f"array({_when(cond, _violation('conditional', CONDITIONAL_RULE, q('$.indicadores_calidad.aplican'), 0))})"


def validate_conditional(docs: DataFrame) -> DataFrame:
    return _explode(docs, F.array_compact(F.expr(conditional_checks_sql())))


def with_mode(docs: DataFrame, projects: DataFrame | None = None) -> DataFrame:
    """Add ``strict``: whether the document's project validates strictly.

    Documents built with their project row already carry its
    ``validation_mode``; others are joined with the project table.
    """
    strict = F.lower(strip("validation_mode")) == STRICT_MODE
    if "validation_mode" in docs.columns:
        return docs.withColumn("strict", strict)
    return docs.join(projects.select("project_id", strict.alias("strict")), "project_id", "left")


def mode_checks_sql(strict: str = "strict") -> str:
    """Documents of projects whose validation mode is not strict are blocked."""
    return f"array({_when(f'NOT coalesce({strict}, false)', _violation('mode', 'modo_validacion', q(''), 0))})"


def document_violations(model_type: T.DataType) -> Column:
    """Every violation of one document, all five stages, as one array."""
    parts = [structure_checks_sql(), mode_checks_sql(), required_checks_sql(),
             typed_placeholder_checks_sql("model", model_type), conditional_checks_sql()]
    return F.expr(f"array_compact(concat({', '.join(parts)}))")


def all_violations(spark: SparkSession, docs: DataFrame, projects: DataFrame) -> DataFrame:
    """Violations as rows ``(project_id, period, stage, rule, path, position, item)``."""
    d = with_mode(docs, projects)
    return _explode(d, document_violations(docs.schema["model"].dataType))


def gate_columns(model_type: T.DataType) -> tuple:
    """(ranked violations, verdict columns) of one document.

    The first expression must be selected as ``v`` before the verdict
    columns, which read it: all checks run in one projection per document
    and the first violation is the least by (stage, rule position, item,
    path), taken with ``array_min``.
    """
    stages = F.array(*[F.lit(s) for s in STAGES])
    ranked = F.transform(document_violations(model_type), lambda v: F.struct(
        F.array_position(stages, v["stage"]).alias("stage_no"), v["position"].alias("position"),
        v["item"].alias("item"), v["path"].alias("path"), v["stage"].alias("stage"), v["rule"].alias("rule")))
    first = F.array_min("v")
    verdict = [F.when(F.size("v") == 0, F.lit("pass")).otherwise(F.lit("block")).alias("verdict"),
               first["stage"].alias("stage"), first["rule"].alias("rule"), first["path"].alias("path"),
               F.size("v").alias("violations")]
    return ranked.alias("v"), verdict


def validation_gate(spark: SparkSession, docs: DataFrame, projects: DataFrame) -> DataFrame:
    """Pass or block per document, with the first failing stage, rule and path.

    ``docs`` holds the typed ``model`` and its ``doc`` variant; the gate needs
    no shuffle beyond the project join (none when the documents carry the
    project's validation mode).
    """
    ranked, verdict = gate_columns(docs.schema["model"].dataType)
    return with_mode(docs, projects).select("project_id", "period", ranked).select("project_id", "period", *verdict)
