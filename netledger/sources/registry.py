"""Saved state of earlier weekly runs.

Each state document is JSON with the keys ``seriales_cpe`` (contract to
device serial), ``cedulas_procesadas`` (national IDs already reported),
``ultima_actualizacion``, ``total_procesados``, ``ultimo_id_cuenta`` (last
issued account number), ``indice_email`` and ``indice_cedula`` (key to
account ``A NNNNNN``).  Any key may be missing.  The documents are parsed
with an explicit schema and flattened into long tables, never into maps
held in memory: the indexes grow with the subscriber base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netledger.functions.text import blank, email_key, id_key
from netledger.operators.snapshots import keep_last

REGISTRY_SCHEMA = T.StructType([
    T.StructField("seriales_cpe", T.MapType(T.StringType(), T.StringType())),
    T.StructField("cedulas_procesadas", T.ArrayType(T.StringType())),
    T.StructField("ultima_actualizacion", T.StringType()),
    T.StructField("total_procesados", T.LongType()),
    T.StructField("ultimo_id_cuenta", T.LongType()),
    T.StructField("indice_email", T.MapType(T.StringType(), T.StringType())),
    T.StructField("indice_cedula", T.MapType(T.StringType(), T.StringType())),
])


def parse_registry(docs: DataFrame) -> DataFrame:
    """Parse ``body`` into the typed state struct ``state``."""
    return docs.select("registry_id", "saved_at",
                       F.from_json("body", REGISTRY_SCHEMA).alias("state"))


def _map_entries(parsed: DataFrame, field: str) -> DataFrame:
    return parsed.select("registry_id", "saved_at",
                         F.explode(F.col(f"state.{field}")).alias("key", "value"))


def registry_entries(docs: DataFrame) -> DataFrame:
    """All state as rows ``(registry_id, kind, key, value)``.

    Kinds: ``seen`` (a reported national ID, value ``""``), ``serial``
    (contract, serial), ``email`` (key stripped and lower-cased, account),
    ``national_id`` (key stripped, account) and one ``counter`` row per
    document with the last issued account number (0 when absent).
    """
    p = parse_registry(docs)
    seen = p.select("registry_id", F.lit("seen").alias("kind"),
                    F.explode("state.cedulas_procesadas").alias("key"), F.lit("").alias("value"))
    serial = _map_entries(p, "seriales_cpe").select("registry_id", F.lit("serial").alias("kind"), "key", "value")
    email = _map_entries(p, "indice_email").select("registry_id", F.lit("email").alias("kind"),
                                                   email_key("key").alias("key"), "value")
    nid = _map_entries(p, "indice_cedula").select("registry_id", F.lit("national_id").alias("kind"),
                                                  blank("key").alias("key"), "value")
    counter = p.select("registry_id", F.lit("counter").alias("kind"), F.lit("").alias("key"),
                       F.coalesce(F.col("state.ultimo_id_cuenta"), F.lit(0)).cast("string").alias("value"))
    return seen.unionByName(serial).unionByName(email).unionByName(nid).unionByName(counter)


def _index(docs: DataFrame, field: str, key_expr) -> DataFrame:
    entries = _map_entries(parse_registry(docs), field).select(
        "registry_id", "saved_at", key_expr("key").alias("key"), F.col("value").alias("account_id"))
    latest = keep_last(entries, ["key"], F.struct("saved_at", "registry_id", "account_id"))
    return latest.select("key", "account_id")


def email_index(docs: DataFrame) -> DataFrame:
    """Email key (stripped, lower-cased) to account; the newest document wins a repeated key."""
    return _index(docs, "indice_email", email_key)


def national_id_index(docs: DataFrame) -> DataFrame:
    """National-ID key (stripped) to account; the newest document wins a repeated key."""
    return _index(docs, "indice_cedula", blank)


def seen_national_ids(docs: DataFrame) -> DataFrame:
    """Distinct normalised national IDs reported in earlier runs (column ``national_id``)."""
    p = parse_registry(docs)
    return (p.select(F.explode("state.cedulas_procesadas").alias("v"))
             .select(id_key("v").alias("national_id")).distinct())


def last_account_no(docs: DataFrame) -> DataFrame:
    """One row ``last_no``: the greatest saved counter, 0 when none."""
    p = parse_registry(docs)
    return p.agg(F.coalesce(F.max("state.ultimo_id_cuenta"), F.lit(0)).cast("bigint").alias("last_no"))
