"""Weekly regulator report of newly installed subscribers.

From the newest orders export, keep closed successful installations, drop
people (national IDs) reported in earlier runs, number the rest with fresh
consecutive account numbers after the last issued one, attach contract and
client data by source precedence, look up the installed device's serial and
lay the rows out in the regulator's 24 columns.  The run also grows the set
of reported national IDs and the email and national-ID account indexes that
the ticket and billing reports use.

What a run reports is committed to a ledger, one commit per orders export
(``netledger.sources.ledger``), and the next run starts from there: numbers
go on without a gap, nobody is reported twice, and a rerun over the same
export gives the same rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import (blank, email_key, first_valid, id_key, identifies, national_id_key,
                                      person_name_parts, phone_digits, service_status)
from netledger.operators.numbering import account_label, number_rows
from netledger.operators.snapshots import keep_last, latest_by_name, newest_name
from netledger.sources.ledger import WeeklyLedger
from netledger.sources.pages import inventory_serials
from netledger.sources.registry import email_index, last_account_no, parse_registry, registry_entries, seen_national_ids
from netledger.sources.sinks import output_root
from netledger.storage import publish, saved
from netledger.tables import read_table, table_key

# Order kind, status and result of a successful installation, compared
# stripped and lower-cased; accents matter.
INSTALL_KIND = "instalación"
CLOSED_STATUS = "cerrado"
SUCCESS_RESULT = "exitosa"

PENDING_SERIAL = "PENDIENTE"
DEFAULT_STRATUM = "PENDIENTE"
SUSPENDED = "SUSPENDIDO"

# Location and declaration constants of the regulator report; the location
# is a parameter of the report job, these are its defaults.
DEFAULT_LOCATION = {
    "department_code": "52",
    "department": "Nariño",
    "municipality_code": "52356",
    "municipality": "Ipiales",
}
NATIONALITY = "Colombia"
DOCUMENT_TYPE = "CÉDULA DE CIUDADANÍA"
SWORN_STATEMENT = "SI"

# Regulator column order and headers.
REGULATOR_COLUMNS = [
    ("account_id", "ID CUENTA"),
    ("department_code", "Código DANE Departamento"),
    ("department", "Departamento"),
    ("municipality_code", "Código DANE Municipio"),
    ("municipality", "Municipio"),
    ("address", "Dirección del predio"),
    ("neighbourhood", "Barrio"),
    ("latitude", "Latitud"),
    ("longitude", "Longitud"),
    ("stratum", "Estrato"),
    ("given_name", "Nombre"),
    ("family_name", "Apellido"),
    ("nationality", "Nacionalidad"),
    ("document_type", "Tipo de documento"),
    ("national_id", "Número documento de identidad"),
    ("phone", "Teléfono"),
    ("mobile_shown", "Celular"),
    ("email", "E mail"),
    ("sworn_statement", "No ha tenido servicio de INTERNET en los últimos seis (6) meses. "
                        "Registre si presenta declaración juramentada (SI/NO)"),
    ("install_date", "Fecha de instalación"),
    ("serial", "NÚMERO DE SERIE DEL CPE INSTALADO"),
    ("end_date", "Fecha de finalización del servicio"),
    ("service_status", "Estado del servicio"),
    ("suspension_cause", "Si el servicio se encuentra suspendido"),
]


# --------------------------------------------------------------------------
# Order selection
# --------------------------------------------------------------------------

def is_successful_install() -> Column:
    return ((F.lower(blank("kind")) == INSTALL_KIND) & (F.lower(blank("status")) == CLOSED_STATUS)
            & (F.lower(blank("result")) == SUCCESS_RESULT))


def successful_installs(orders: DataFrame) -> DataFrame:
    """Orders that are closed, successful installations (repeated rows each kept)."""
    return orders.filter(is_successful_install())


def conform_order_keys(orders: DataFrame) -> DataFrame:
    """Add comparable join keys: stripped text with one trailing ``.0`` dropped."""
    return orders.withColumns({"client_key": id_key("client_id"), "contract_key": id_key("contract_id"),
                               "national_key": id_key("national_id")})


def install_date(c) -> Column:
    """Installation date text: ``-0500`` offsets removed, text before the first space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(F.replace(col, F.lit(" -0500"), F.lit("")), " ", 1)


def new_installations(install_orders: DataFrame, seen: DataFrame) -> DataFrame:
    """Successful installs of the newest export whose national ID was not reported before.

    ``seen`` holds normalised IDs (column ``national_id``).  Blank IDs match
    each other; two orders of one person in this export are both kept.
    """
    rows = conform_order_keys(successful_installs(latest_by_name(install_orders)))
    return rows.join(seen.withColumnRenamed("national_id", "national_key"), "national_key", "left_anti")


def numbered_installations(new_rows: DataFrame, last_no: Column) -> DataFrame:
    """Number new rows gaplessly after ``last_no`` in ascending ``ord``."""
    numbered = number_rows(new_rows, "ord", start=last_no + 1, out_col="account_no")
    return numbered.withColumn("account_id", account_label("account_no"))


# --------------------------------------------------------------------------
# Contract and client context
# --------------------------------------------------------------------------

def context_rows(contract_snapshots: DataFrame, subscriber_snapshots: DataFrame,
                 fan_out: bool = False) -> tuple[DataFrame, DataFrame]:
    """Contracts (columns ``k_*``) and clients (``c_*``) of the newest exports, by key.

    With ``fan_out`` every row with a key is returned, so repeated keys
    multiply the orders that they join.  Without it, the last exported
    contract and client per key are, which keeps one record per order for
    numbering.
    """
    # A blank ID identifies nothing: rows without one are never matched, so a
    # blank key cannot pair every blank-keyed order with every blank-keyed row.
    k = latest_by_name(contract_snapshots).withColumn("contract_key", id_key("contract_id")) \
        .filter(F.col("contract_key") != "")
    c = latest_by_name(subscriber_snapshots).withColumn("client_key", id_key("client_id")) \
        .filter(F.col("client_key") != "")
    if not fan_out:
        k = keep_last(k, ["contract_key"])
        c = keep_last(c, ["client_key"])
    k = k.select("contract_key", *[F.col(x).alias(f"k_{x}") for x in k.columns if x != "contract_key"])
    c = c.select("client_key", *[F.col(x).alias(f"c_{x}") for x in c.columns if x != "client_key"])
    return k, c


def order_context(orders: DataFrame, contracts: DataFrame, clients: DataFrame) -> DataFrame:
    """Orders with the columns of their ``context_rows``."""
    return orders.join(contracts, "contract_key", "left").join(clients, "client_key", "left")


def subscriber_fields(ctx: DataFrame) -> DataFrame:
    """The 24-field subscriber record of each order, by source precedence.

    ``ctx`` is ``order_context`` output; account numbers that it holds are
    kept.  Phone and mobile fill each other when one is blank.
    """
    listed = F.split(blank("k_phones"), r"\s+-\s+")[0]  # a contract may list two numbers
    phone_c = phone_digits(F.coalesce(F.nullif(first_valid("c_phone"), F.lit("")), listed))
    mobile_c = phone_digits(F.coalesce(F.nullif(first_valid("c_mobile"), F.lit("")), listed))
    phone = F.when(phone_c != "", phone_c).otherwise(mobile_c)
    mobile = F.when(mobile_c != "", mobile_c).otherwise(phone_c)
    return ctx.select(
        "ord", "order_id",
        first_valid("client_key").alias("client_id"),
        first_valid("contract_key").alias("contract_id"),
        first_valid("national_key").alias("national_id"),
        first_valid("k_pppoe_user").alias("custom_id"),
        first_valid("client_name", "k_client_name", "c_name").alias("full_name"),
        first_valid("c_email", "k_email").alias("email"),
        phone.alias("phone"),
        mobile.alias("mobile"),
        first_valid("contract_address", "k_contract_address").alias("address"),
        first_valid("c_extra_address").alias("address_extra"),
        first_valid("c_neighbourhood").alias("neighbourhood"),
        first_valid("c_zone").alias("zone"),
        first_valid("latitude").alias("latitude"),
        first_valid("longitude").alias("longitude"),
        install_date(first_valid("finished_at")).alias("install_date"),
        first_valid("k_status").alias("contract_status"),
        first_valid("k_mac_address").alias("mac_address"),
        first_valid("plan_name", "k_plan_name").alias("plan"),
        F.when(first_valid("k_stratum") != "", first_valid("k_stratum"))
         .otherwise(F.lit(DEFAULT_STRATUM)).alias("stratum"),
        F.lit("").alias("end_date"),
        F.lit("").alias("suspension_cause"),
        "contract_key", "national_key",
        *[c for c in ("account_no", "account_id") if c in ctx.columns],
    )


def with_serials(records: DataFrame, serials: DataFrame) -> DataFrame:
    """Attach the device serial by contract (``PENDIENTE`` when unknown or blank)."""
    s = serials.select(F.col("contract_id").alias("contract_key"), F.col("serial").alias("__serial"))
    out = records.join(s, "contract_key", "left")
    return out.withColumn("serial", F.coalesce(F.col("__serial"), F.lit(PENDING_SERIAL))).drop("__serial", "contract_key")


def regulator_rows(records: DataFrame, location: dict | None = None) -> DataFrame:
    """Numbered records in the regulator's 24 columns (English names, official order).

    The report's mobile column repeats the phone, as the regulator template
    has always been filled; the record keeps the true mobile.
    """
    loc = {**DEFAULT_LOCATION, **(location or {})}
    given, family = person_name_parts("full_name")
    status = service_status("contract_status")
    values = {
        "account_id": F.col("account_id"),
        "department_code": F.lit(loc["department_code"]),
        "department": F.lit(loc["department"]),
        "municipality_code": F.lit(loc["municipality_code"]),
        "municipality": F.lit(loc["municipality"]),
        "address": F.col("address"),
        "neighbourhood": F.col("neighbourhood"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "stratum": F.col("stratum"),
        "given_name": given,
        "family_name": family,
        "nationality": F.lit(NATIONALITY),
        "document_type": F.lit(DOCUMENT_TYPE),
        "national_id": F.col("national_id"),
        "phone": F.col("phone"),
        "mobile_shown": F.col("phone"),
        "email": F.col("email"),
        "sworn_statement": F.lit(SWORN_STATEMENT),
        "install_date": F.col("install_date"),
        "serial": F.col("serial"),
        "end_date": F.col("end_date"),
        "service_status": status,
        "suspension_cause": F.when(status == SUSPENDED, F.col("suspension_cause")).otherwise(F.lit("")),
    }
    return records.select("account_no", *[values[name].alias(name) for name, _ in REGULATOR_COLUMNS])


def with_official_headers(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(n).alias(h) for n, h in REGULATOR_COLUMNS])


# --------------------------------------------------------------------------
# Whole run over inputs and prior state
# --------------------------------------------------------------------------

class WeeklyTables(NamedTuple):
    """What a weekly run reads beside the orders."""

    contract_snapshots: DataFrame
    subscriber_snapshots: DataFrame
    listing_pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> WeeklyTables:
        return cls(*(read_table(spark, base_dir, name) for name in cls._fields))

    def lookups(self) -> Lookups:
        contracts, clients = context_rows(self.contract_snapshots, self.subscriber_snapshots)
        return Lookups(contracts, clients, inventory_serials(self.listing_pages))


class Lookups(NamedTuple):
    """What subscriber records take from the weekly tables: one contract, client and device serial per key."""

    contracts: DataFrame
    clients: DataFrame
    serials: DataFrame

    def stored(self) -> Lookups:
        """The same, worked out once for all exports that follow."""
        return Lookups(*map(saved, self))


def subscriber_rows(new_rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Subscriber records of new installations, with their devices' serials; account numbers are kept."""
    return with_serials(subscriber_fields(order_context(new_rows, lookups.contracts, lookups.clients)), lookups.serials)


def report_export(ledger: WeeklyLedger, name: str, orders: DataFrame, lookups: Lookups) -> None:
    """Number and commit the new installations among one export's ``orders``, unless its commit ``name`` exists.

    Numbering reads the new rows three times, so they are stored first.
    """
    if name in ledger.commits():
        return
    new_rows = saved(new_installations(orders, ledger.seen()))
    numbered = numbered_installations(new_rows, F.lit(ledger.last_no()))
    ledger.commit(name, subscriber_rows(numbered, lookups).withColumn("source_file", F.lit(name)))


def weekly_run(spark: SparkSession, base_dir: str) -> tuple[WeeklyLedger, DataFrame]:
    """The ledger after the newest orders export was reported, and the records of that export."""
    orders = read_table(spark, base_dir, "install_orders")
    ledger = WeeklyLedger(spark, output_root(spark, f"weekly_ledger/{table_key(base_dir)}"), read_table(spark, base_dir, "registry_docs"))
    name = orders.agg(F.max("source_file")).first()[0]
    if name is None:
        return ledger, ledger.records().limit(0)
    report_export(ledger, name, orders.where(F.col("source_file") == name), WeeklyTables.read(spark, base_dir).lookups())
    return ledger, ledger.records(name)


def new_index_entries(records: DataFrame) -> DataFrame:
    """Index entries contributed by numbered records: (kind, key, account_id, account_no).

    National IDs are keyed exactly as the seen-ID check keys them (stripped,
    one ``.0`` dropped), so an ID the index maps is also an ID the next run
    recognises as reported.
    """
    by_email = records.select(F.lit("email").alias("kind"), email_key("email").alias("key"),
                              "account_id", "account_no")
    by_nid = records.select(F.lit("national_id").alias("kind"), id_key("national_id").alias("key"),
                            "account_id", "account_no")
    return by_email.unionByName(by_nid).filter(identifies("key"))


def merged_indexes(old_email: DataFrame, old_nid: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Old index entries overlaid with new ones; among new, the greater account number wins."""
    old = (old_email.select(F.lit("email").alias("kind"), "key", "account_id")
           .unionByName(old_nid.select(F.lit("national_id").alias("kind"), "key", "account_id"))
           .select("kind", "key", "account_id", F.lit(0).alias("__new"), F.lit(None).cast("bigint").alias("account_no")))
    new = new_entries.select("kind", "key", "account_id", F.lit(1).alias("__new"), "account_no")
    both = old.unionByName(new).filter(identifies("key"))
    return keep_last(both, ["kind", "key"], F.struct("__new", "account_no")).select("kind", "key", "account_id")


# --------------------------------------------------------------------------
# Jobs over a folder of input tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------

def _t(spark, base, name):
    return read_table(spark, base, name)


def filter_successful_installs(spark: SparkSession, base_dir: str) -> DataFrame:
    return successful_installs(_t(spark, base_dir, "install_orders")).select("ord", "order_id")


def conform_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    o = _t(spark, base_dir, "install_orders")
    return o.select("ord", id_key("client_id").alias("client_id"), id_key("contract_id").alias("contract_id"),
                    id_key("national_id").alias("national_id"))


def anti_join_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    o, reg = _t(spark, base_dir, "install_orders"), _t(spark, base_dir, "registry_docs")
    return new_installations(o, seen_national_ids(reg)).select(
        "ord", "order_id", F.col("national_key").alias("national_id"))


def assign_account_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    o, reg = _t(spark, base_dir, "install_orders"), _t(spark, base_dir, "registry_docs")
    rows = new_installations(o, seen_national_ids(reg))
    return numbered_installations(rows, last_account_no(reg).scalar()).select("ord", "account_no", "account_id")


def accumulate_seen_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported national IDs after this week's run: earlier ones plus its new ones."""
    ledger, _ = weekly_run(spark, base_dir)
    return ledger.seen()


def account_indexes(ledger: WeeklyLedger) -> DataFrame:
    """Email and national-ID indexes: the saved ones, overlaid by what the ledger's runs numbered."""
    return merged_indexes(email_index(ledger.registry_docs), known_national_ids(ledger.registry_docs), new_index_entries(ledger.records()))


def upsert_account_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email and national-ID indexes after this week's run."""
    ledger, _ = weekly_run(spark, base_dir)
    return account_indexes(ledger)


def known_national_ids(reg: DataFrame) -> DataFrame:
    """The saved index of national IDs, keyed as new entries are (without a trailing ``.0``)."""
    p = parse_registry(reg).select("registry_id", "saved_at", F.explode("state.indice_cedula").alias("k", "account_id"))
    p = p.withColumn("key", id_key("k"))
    return keep_last(p, ["key"], F.struct("saved_at", "registry_id", "account_id")).select("key", "account_id")


def scan_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved weekly-run state as one long table ``(registry_id, kind, key, value)``.

    Kinds: ``seen`` (reported national IDs), ``serial`` (contract to device
    serial), ``email`` and ``national_id`` (index key to account) and one
    ``counter`` row per document.  Entries repeated across documents stay;
    the jobs that need one value per key choose the newest document.
    """
    return registry_entries(_t(spark, base_dir, "registry_docs"))


def device_serial_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contract to device serial; replaces the stored map."""
    serials = inventory_serials(_t(spark, base_dir, "listing_pages")).select("contract_id", "serial")
    return publish(serials, output_root(spark, f"device_serials/{table_key(base_dir)}"))


def lookup_device_serial(spark: SparkSession, base_dir: str) -> DataFrame:
    o, reg, pages = (_t(spark, base_dir, n) for n in ("install_orders", "registry_docs", "listing_pages"))
    rows = new_installations(o, seen_national_ids(reg))
    return with_serials(rows, inventory_serials(pages)).select("ord", "serial")


def install_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "install_orders").select("ord", install_date("finished_at").alias("install_date"))


def split_person_names(spark: SparkSession, base_dir: str) -> DataFrame:
    given, family = person_name_parts("client_name")
    return _t(spark, base_dir, "install_orders").select("ord", given.alias("given_name"),
                                                        family.alias("family_name"))


def translate_service_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "contract_snapshots").select("ord", service_status("status").alias("service_status"))


def standardize_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "subscriber_snapshots").select(
        "ord", phone_digits("phone").alias("phone"), phone_digits("mobile").alias("mobile"))


def standardize_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "subscriber_snapshots").select(
        "ord", email_key("email").alias("email"), national_id_key("national_id").alias("national_id"))


def join_order_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest orders with every matching contract and client row (duplicates fan out)."""
    o, k, c = (_t(spark, base_dir, n) for n in ("install_orders", "contract_snapshots", "subscriber_snapshots"))
    orders = conform_order_keys(latest_by_name(o))
    ctx = order_context(orders, *context_rows(k, c, fan_out=True))
    return ctx.select(F.col("ord").alias("order_ord"), F.col("k_ord").alias("contract_ord"),
                      F.col("c_ord").alias("client_ord"))


def subscriber_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """24-field subscriber records of this week's new installations."""
    o, reg = _t(spark, base_dir, "install_orders"), _t(spark, base_dir, "registry_docs")
    rec = subscriber_rows(new_installations(o, seen_national_ids(reg)), WeeklyTables.read(spark, base_dir).lookups())
    return rec.withColumns({"municipality": F.lit(DEFAULT_LOCATION["municipality"]),
                            "department": F.lit(DEFAULT_LOCATION["department"])}).drop("national_key")


def regulator_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """This week's numbered records in the regulator's column order, under its headers."""
    return with_official_headers(weekly_installation_report(spark, base_dir))


def weekly_installation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly report of the newest orders export (English column names, account order); it is committed to the ledger."""
    _, records = weekly_run(spark, base_dir)
    return regulator_rows(records).orderBy("account_no")


def weekly_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    o, reg = _t(spark, base_dir, "install_orders"), _t(spark, base_dir, "registry_docs")
    rows = conform_order_keys(successful_installs(latest_by_name(o)))
    seen = seen_national_ids(reg).select(F.col("national_id").alias("national_key"), F.lit(True).alias("__seen"))
    flagged = rows.join(seen, "national_key", "left")
    return flagged.agg(F.count(F.lit(1)).alias("total"),
                       F.count_if(F.col("__seen").isNotNull()).alias("already_seen"),
                       F.count_if(F.col("__seen").isNull()).alias("new_rows"))


def scan_latest_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot name and row count of each stacked export."""
    parts = [newest_name(_t(spark, base_dir, n)).select(F.lit(n).alias("table_name"), "source_file", "row_count")
             for n in ("install_orders", "contract_snapshots", "subscriber_snapshots")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def contract_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts added, removed or changed in status between the two newest contract exports.

    Each export is reduced to its last exported row per contract (stripped
    ID, one ``.0`` dropped; rows without an ID are not contracts), and the
    two are matched with a full outer join.  A status change compares the
    stripped, upper-cased statuses, so a change of case alone is not one.
    The regulator's service status before and after is shown, so
    suspensions and retirements since the previous export stand out.
    """
    k = _t(spark, base_dir, "contract_snapshots")
    names = [r[0] for r in k.select("source_file").distinct().orderBy(F.desc("source_file")).limit(2).collect()]
    previous = names[1] if len(names) > 1 else None

    def last_rows(name, side):
        rows = k.filter(F.col("source_file") == F.lit(name)).withColumn("contract_key", id_key("contract_id"))
        rows = keep_last(rows.filter(F.col("contract_key") != ""), ["contract_key"])
        return rows.select("contract_key", blank("status").alias(f"{side}_status"),
                           service_status("status").alias(f"{side}_service"))

    new = last_rows(names[0] if names else None, "new")
    old = last_rows(previous, "old")
    both = old.join(new, "contract_key", "full")
    change = (F.when(F.col("old_status").isNull(), F.lit("added"))
               .when(F.col("new_status").isNull(), F.lit("removed"))
               .when(F.upper("old_status") != F.upper("new_status"), F.lit("status_changed")))
    return both.select(F.col("contract_key").alias("contract_id"), change.alias("change"),
                       "old_status", "new_status", "old_service", "new_service").filter(F.col("change").isNotNull())
