"""Per-client billing and arrears report.

Input: the invoice export modified last, the newest contract and client
exports and the saved account indexes.  Steps:

1. Clean every text cell, type dates, money and billing periods, flag paid
   invoices and drop void ones.
2. Keep the last exported row of each repeated invoice (same client,
   contract, period and due dates).
3. Reduce to one row per client in a single aggregation: counts and totals,
   the latest invoice and the last known dates.
4. Reduce to one row per client and contract, join the enabled contracts and
   list each client's distinct contracts, states and plans in order.
5. Resolve the client's account through the email index, then the
   national-ID index; derive the next cutoff and the arrears status; sort.

The report is always a full snapshot: no client is skipped because it was
reported before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import blank, email_key, fold_key, id_key, first_valid
from netledger.functions.values import (billing_period, money_sum, nearest_to_day,
                                        paid_class, parse_amount, parse_day_first,
                                        status_key, whole_number)
from netledger.operators.snapshots import keep_last, latest_by_mtime, latest_by_name
from netledger.sources.registry import email_index, national_id_index
from netledger.storage import saved
from netledger.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 4, 30)
CUTOFF_DAY = 5
GRACE_DAYS = 5

# Arrears statuses, in the exports' language.
UP_TO_DATE = "AL DÍA"
IN_ARREARS = "EN MORA"
ALERT = "ALERTA"
PENDING = "PENDIENTE"
NO_DATE = "SIN FECHA"
NO_ACCOUNT = "SIN_ID"

# Invoice identity used to drop repeated exports of the same invoice.
INVOICE_KEY = ["client_id", "contract_id", "period", "due_first", "due_second"]

INVOICE_TEXT_COLUMNS = ["source_file", "invoice_no", "client_id", "contract_id", "client_name",
                        "issued_at", "due_first", "due_second", "details", "status", "amount",
                        "balance", "invoice_type"]


def _as_date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date") if not isinstance(as_of, str) else F.to_date(F.lit(as_of))


# --------------------------------------------------------------------------
# Invoice preparation
# --------------------------------------------------------------------------

def clean_text(df: DataFrame, done: tuple | list = ()) -> DataFrame:
    """Every string column blank-filled and stripped, but for those ``done`` already; other columns unchanged."""
    return df.select(*[blank(c).alias(c) if t == "string" and c not in done else F.col(c) for c, t in df.dtypes])


def valued_invoices(rows: DataFrame) -> DataFrame:
    """Add parsed amounts and the paid flag to invoices, cleaned or not."""
    return rows.withColumns({
        "amount_value": parse_amount("amount"),
        "balance_value": parse_amount("balance") if "balance" in rows.columns else F.lit(0.0),
        "is_paid": status_key("status") == "PAGADO",
    })


def typed_invoices(rows: DataFrame) -> DataFrame:
    """Add parsed dates to invoices, cleaned or not."""
    return rows.withColumns({
        "issued": parse_day_first("issued_at"),
        "due1": parse_day_first("due_first"),
        "due2": parse_day_first("due_second"),
    }).withColumn("ref_date", F.coalesce("issued", "due1", "due2"))


def invoice_order() -> Column:
    """Invoice order: by reference date, undated invoices last, then by ``ord``."""
    return F.struct(F.col("ref_date").isNull().alias("undated"), F.col("ref_date"), F.col("ord"))


def billed_export(invoice_rows: DataFrame) -> DataFrame:
    """Rows of the invoice export modified last."""
    return latest_by_mtime(invoice_rows)


def surviving_invoices(invoice_rows: DataFrame, key: list = INVOICE_KEY) -> DataFrame:
    """Typed, non-void invoices of the billed export, one per ``key`` (last exported wins).

    Before repeats are gone, the key is cleaned, and amounts and the paid flag are parsed, as they take less room than their
    texts when rows are sent.  Everything else follows afterwards and from the exported text, so that no cell is stripped
    twice.  All in one step make a method of more than 8,000 bytes, which the JVM never compiles.
    """
    rows = billed_export(invoice_rows).filter(status_key("status") != "ANULADO")
    rows = rows.withColumns({c: blank(c) for c in INVOICE_KEY if c != "period"}
                            | {"period": billing_period("details", parse_day_first("issued_at"))})
    return clean_text(typed_invoices(keep_last(valued_invoices(rows), key)), done=INVOICE_KEY + key)


# --------------------------------------------------------------------------
# Contracts and clients
# --------------------------------------------------------------------------

def enabled_contracts(newest_contracts: DataFrame) -> DataFrame:
    """Rows of the newest contract export whose status is HABILITADO (any case, stripped)."""
    return newest_contracts.filter(F.upper(blank("status")) == "HABILITADO")


def contract_attributes(newest_contracts: DataFrame) -> DataFrame:
    """One enabled contract per stripped ID: plan, state and row position."""
    c = enabled_contracts(newest_contracts).withColumn("contract_key", blank("contract_id"))
    return keep_last(c, ["contract_key"]).select(
        F.col("contract_key").alias("contract_id"), blank("plan_name").alias("plan"),
        blank("status").alias("contract_state"), F.col("ord").alias("contract_ord"))


def contract_emails(newest_contracts: DataFrame) -> DataFrame:
    """Email key of each contract of the newest export (last exported row per ID)."""
    c = newest_contracts.withColumn("contract_key", blank("contract_id"))
    return keep_last(c, ["contract_key"]).select(
        F.col("contract_key").alias("contract_id"), email_key("email").alias("contract_email"))


def client_rows(newest_clients: DataFrame) -> DataFrame:
    """One client row per stripped ID from the newest client export (greatest ``ord``)."""
    c = newest_clients.withColumn("client_key", blank("client_id"))
    return keep_last(c, ["client_key"])


def client_attributes(newest_clients: DataFrame) -> DataFrame:
    return client_rows(newest_clients).select(
        F.col("client_key").alias("client_id"), F.col("ord").alias("client_ord"),
        blank("name").alias("client_name_export"), F.col("email").alias("client_email_raw"),
        F.col("national_id").alias("client_national_id"), F.col("phone").alias("client_phone"),
        F.col("mobile").alias("client_mobile"), F.col("address").alias("client_address"),
        F.col("unpaid_invoices").alias("client_unpaid_invoices"),
        F.col("unpaid_balance").alias("client_unpaid_balance"),
        F.col("invoice_type").alias("client_invoice_type"))


# --------------------------------------------------------------------------
# Invoice context
# --------------------------------------------------------------------------

def invoice_context(invoices: DataFrame, contracts: DataFrame, client_keys: DataFrame) -> DataFrame:
    """Surviving invoices with their enabled contract and client row.

    Left joins on the invoice's own contract and client IDs; rows without a
    client ID are dropped afterwards.  Plan and state are ``""`` when no
    enabled contract matches.
    """
    joined = (invoices.join(contracts, "contract_id", "left")
                      .join(client_keys, "client_id", "left"))
    return (joined.filter(F.col("client_id") != "")
                  .withColumn("plan", F.coalesce("plan", F.lit("")))
                  .withColumn("contract_state", F.coalesce("contract_state", F.lit(""))))


def billable_invoices(invoice_rows: DataFrame) -> DataFrame:
    """Surviving invoices with a client: what every per-client figure is computed from.

    Contracts and clients join the aggregates of these rows, never the rows
    themselves, so a client with a large share of all invoices is reduced
    before anything is shuffled by client.
    """
    return surviving_invoices(invoice_rows).filter(F.col("client_id") != "")


def newest_exports(contract_snapshots: DataFrame, subscriber_snapshots: DataFrame):
    """The newest contract and client exports, each chosen once per job."""
    return latest_by_name(contract_snapshots), latest_by_name(subscriber_snapshots)


#: What the report takes from each billable invoice.
REPORT_FIELDS = ["client_id", "contract_id", "client_name", "ord", "ref_date", "issued", "due1", "due2", "period",
                 "amount_value", "balance_value", "is_paid"]


def refuse_empty(rows: DataFrame) -> None:
    if rows.isEmpty():
        raise ValueError("no billable invoice rows remain; refusing to publish an empty report")


def require_billable(invoice_rows: DataFrame) -> None:
    """Fail when no billable invoice row would remain.

    Deduplication keeps one row of every invoice key and the key includes
    the client, so billable rows remain exactly when the billed export has a
    non-void row with a client.  That is answered by a filtered scan that
    stops at the first hit -- no shuffle, unlike probing the deduplicated
    rows themselves.
    """
    billed = billed_export(invoice_rows)
    refuse_empty(billed.filter((status_key("status") != "ANULADO") & (blank("client_id") != "")))


# --------------------------------------------------------------------------
# Per-client reductions
# --------------------------------------------------------------------------

def _last_known(c: str) -> Column:
    """Value of ``c`` from the latest invoice where it is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), invoice_order()))


#: What is known of each client's latest invoice.
LATEST_FIELDS = ["ord", "is_paid", "contract_id", "client_name"]


def client_totals(rows: DataFrame, latest: list = LATEST_FIELDS) -> DataFrame:
    """One aggregation per client over the billable rows.

    ``latest`` names the fields wanted of the latest invoice: they travel as
    one value, from which the planner drops none by itself.
    """
    paid = F.col("is_paid")
    return rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(paid).alias("paid_invoices"),
        money_sum(F.when(paid, F.col("amount_value"))).alias("total_paid"),
        F.size(F.collect_set(F.when(paid, F.col("period")))).cast("bigint").alias("paid_months"),
        F.coalesce(F.max(F.when(paid, F.col("period"))), F.lit("")).alias("last_paid_month"),
        money_sum("balance_value").alias("balance_total"),
        F.max_by(F.struct(*latest), invoice_order()).alias("latest"),
        _last_known("issued").alias("last_issued"),
        _last_known("due1").alias("last_due1"),
        _last_known("due2").alias("last_due2"),
    )


LIST_COLUMNS = {"contracts": "contract_id", "contract_states": "contract_state", "plans": "plan"}


def client_contracts(invoices: DataFrame) -> DataFrame:
    """Each client's contracts with the place ``o`` of their first invoice, reduced before any shuffle."""
    return invoices.groupBy("client_id", "contract_id").agg(F.min(invoice_order()).alias("o"))


def client_distinct_lists(pairs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct non-blank contracts, states and plans per client, by first appearance.

    Plan and state follow from the contract, so contracts join the clients'
    contracts (``pairs``), not invoices, and only distinct values are gathered
    per client and ordered.
    """
    kv = F.explode(F.array(*[F.struct(F.lit(k).alias("list"), F.col(v).alias("value"))
                             for k, v in LIST_COLUMNS.items()]))
    vals = pairs.join(contracts, "contract_id", "left").select("client_id", "o", kv.alias("kv")) \
                .select("client_id", "o", "kv.list", "kv.value").filter(F.col("value") != "")
    first = vals.groupBy("client_id", "list", "value").agg(F.min("o").alias("o"))

    def gathered(name):
        items = F.array_sort(F.collect_list(F.when(F.col("list") == name, F.struct("o", "value"))))
        return F.array_join(F.transform(items, lambda x: x["value"]), ", ").alias(name)

    return first.groupBy("client_id").agg(*[gathered(k) for k in LIST_COLUMNS])


def with_lists(clients: DataFrame, lists: DataFrame) -> DataFrame:
    out = clients.join(lists, "client_id", "left")
    return out.fillna("", subset=list(LIST_COLUMNS))


def resolve_accounts(pairs: DataFrame, client_keys: DataFrame, contract_mail: DataFrame,
                     email_idx: DataFrame, nid_idx: DataFrame) -> DataFrame:
    """Account of each billed client: first indexed email, else national ID, else SIN_ID.

    Email candidates are the client's own email, then the emails of the
    contracts of its invoices in invoice order (``pairs``).  Each (client,
    email) pair is reduced to its best rank before the index join, so the join
    sees one row per distinct candidate.
    """
    clients = pairs.select("client_id").distinct().join(client_keys, "client_id", "left")
    order_type = pairs.schema["o"].dataType
    own = clients.select("client_id", email_key("client_email_raw").alias("email"),
                         F.struct(F.lit(0).alias("p"), F.lit(None).cast(order_type).alias("o")).alias("rank"))
    via_contract = pairs.join(contract_mail, "contract_id", "inner").select(
        "client_id", F.col("contract_email").alias("email"),
        F.struct(F.lit(1).alias("p"), F.col("o")).alias("rank"))
    cands = own.unionByName(via_contract).filter(F.col("email") != "")
    best_rank = cands.groupBy("client_id", "email").agg(F.min("rank").alias("rank"))
    hits = best_rank.join(email_idx.withColumnRenamed("key", "email"), "email", "inner")
    by_email = hits.groupBy("client_id").agg(
        F.min_by(F.struct("account_id", "email"), F.col("rank")).alias("hit"))
    nid = clients.select("client_id", id_key("client_national_id").alias("key")) \
                 .join(nid_idx, "key", "inner").select("client_id", F.col("account_id").alias("nid_account"))
    out = clients.select("client_id").join(by_email, "client_id", "left").join(nid, "client_id", "left")
    return out.select(
        "client_id",
        F.coalesce(F.col("hit.account_id"), F.col("nid_account"), F.lit(NO_ACCOUNT)).alias("account_id"),
        F.coalesce(F.col("hit.email"), F.lit("")).alias("email"))


def arrears_status(latest_paid, last_due1, last_due2, as_of) -> Column:
    """Arrears class on ``as_of`` (whole days) from the latest invoice and last due dates."""
    day = _as_date(as_of)
    d1 = F.col(last_due1).cast("date") if isinstance(last_due1, str) else last_due1.cast("date")
    d2 = F.col(last_due2).cast("date") if isinstance(last_due2, str) else last_due2.cast("date")
    paid = F.col(latest_paid) if isinstance(latest_paid, str) else latest_paid
    return (F.when(paid, F.lit(UP_TO_DATE))
             .when(d2.isNotNull() & (day > F.date_add(d2, GRACE_DAYS)), F.lit(IN_ARREARS))
             .when(d2.isNotNull() & (day > d2), F.lit(ALERT))
             .when(d2.isNotNull(), F.lit(PENDING))
             .when(d1.isNotNull() & (day > d1), F.lit(ALERT))
             .when(d1.isNotNull(), F.lit(PENDING))
             .otherwise(F.lit(NO_DATE)))




# Report columns in delivery order, with the workbook headers.
REPORT_HEADERS = [
    ("account_id", "ID CUENTA"), ("client_id", "ID CLIENTE"), ("name", "NOMBRE"),
    ("document", "DOCUMENTO"), ("email", "EMAIL"), ("phone", "TELÉFONO"), ("address", "DIRECCIÓN"),
    ("main_contract", "ID CONTRATO PRINCIPAL"), ("contracts", "CONTRATOS ASOCIADOS"),
    ("contract_states", "ESTADOS CONTRATO"), ("plans", "PLANES ASOCIADOS"), ("invoices", "TOTAL FACTURAS"),
    ("paid_invoices", "FACTURAS PAGADAS"), ("paid_months", "MESES PAGADOS"),
    ("last_paid_month", "ÚLTIMO MES PAGADO"), ("total_paid", "VALOR TOTAL PAGADO"),
    ("last_issued", "FECHA EMISIÓN (FACTURA ÚLTIMA)"), ("last_due1", "PRIMER VENCIMIENTO"),
    ("last_due2", "SEGUNDO VENCIMIENTO"), ("next_cutoff", "PRÓXIMO CORTE"), ("status", "ESTADO GENERAL"),
]


def billing_report_frame(invoice_rows, contract_snapshots, subscriber_snapshots, registry_docs,
                         as_of=DEFAULT_AS_OF, fail_when_empty: bool = False) -> DataFrame:
    """The per-client billing report, 21 columns, sorted by next cutoff, account, client.

    Invoices are parsed and deduplicated once and stored, then reduced once to
    each client's contracts, which lists and accounts both follow from.  The
    report is stored before it is sorted, as a sort reads its input twice.
    """
    contracts, subscribers = newest_exports(contract_snapshots, subscriber_snapshots)
    rows = saved(billable_invoices(invoice_rows).select(REPORT_FIELDS))
    if fail_when_empty:
        refuse_empty(rows)
    pairs = saved(client_contracts(rows))
    clients = client_attributes(subscribers)
    totals = client_totals(rows)
    lists = client_distinct_lists(pairs, contract_attributes(contracts))
    accounts = resolve_accounts(pairs, clients, contract_emails(contracts),
                                email_index(registry_docs), national_id_index(registry_docs))
    wide = (totals.join(clients, "client_id", "left")
                  .join(lists, "client_id", "left")
                  .join(accounts, "client_id", "left"))
    out = wide.select(
        "account_id", "client_id",
        first_valid("client_name_export", "latest.client_name", case_sensitive=False).alias("name"),
        first_valid("client_national_id", case_sensitive=False).alias("document"),
        "email",
        first_valid("client_phone", "client_mobile", case_sensitive=False).alias("phone"),
        first_valid("client_address", case_sensitive=False).alias("address"),
        F.col("latest.contract_id").alias("main_contract"),
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in LIST_COLUMNS],
        "invoices", "paid_invoices", "paid_months", "last_paid_month", "total_paid",
        "last_issued", "last_due1", "last_due2",
        nearest_to_day("last_due1", "last_due2", CUTOFF_DAY).alias("next_cutoff"),
        arrears_status("latest.is_paid", "last_due1", "last_due2", as_of).alias("status"),
    )
    return saved(out).orderBy(F.col("next_cutoff").asc_nulls_last(), "account_id", "client_id")


# --------------------------------------------------------------------------
# Jobs over a folder of input tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------

def _tables(spark, base, *names):
    return [read_table(spark, base, n) for n in names]


def scan_latest_by_mtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the invoice export modified last (ties: greater file name)."""
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return billed_export(inv).select("ord", "source_file")


def clean_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice rows with every text column blank-filled and stripped."""
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return clean_text(inv.select("ord", *INVOICE_TEXT_COLUMNS))


def standardize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return inv.select("ord", parse_amount("amount").alias("amount"))


def standardize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return inv.select("ord", parse_day_first("issued_at").alias("issued"),
                      parse_day_first("due_first").alias("due1"),
                      parse_day_first("due_second").alias("due2"))


def billing_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return inv.select("ord", billing_period("details", parse_day_first("issued_at")).alias("period"))


def classify_invoice_status(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return inv.select("ord", paid_class("status").alias("paid_class"))


def filter_void_flag_paid(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    s = status_key("status")
    return inv.filter(s != "ANULADO").select("ord", (s == "PAGADO").alias("is_paid"))


def invoice_reference_date(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    ref = F.coalesce(parse_day_first("issued_at"), parse_day_first("due_first"), parse_day_first("due_second"))
    return inv.select("ord", ref.alias("ref_date"))


def invoice_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing type per invoice; the invoice column is used whenever the export has one."""
    inv, subs = _tables(spark, base_dir, "invoice_rows", "subscriber_snapshots")
    type_cols = [c for c in inv.columns if "TIPO FACTURA" in fold_key_text(c) or c == "invoice_type"]
    if type_cols:
        return inv.select("ord", blank(type_cols[0]).alias("billing_type"))
    clients = client_attributes(latest_by_name(subs)).select("client_id", "client_invoice_type")
    return inv.withColumn("client_id", blank("client_id")).join(clients, "client_id", "left") \
              .select("ord", blank("client_invoice_type").alias("billing_type"))


def fold_key_text(name: str) -> str:
    """Header folding on the driver, for choosing columns by name (schema-level only)."""
    import unicodedata
    import re
    s = "".join(x for x in unicodedata.normalize("NFKD", name) if ord(x) < 128).upper()
    return re.sub(r"[^A-Z0-9]+", " ", s).strip()


def dedupe_keep_last(spark: SparkSession, base_dir: str) -> DataFrame:
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return surviving_invoices(inv).select("ord", "client_id", "contract_id", "period")


def filter_enabled_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    (contracts,) = _tables(spark, base_dir, "contract_snapshots")
    return enabled_contracts(latest_by_name(contracts)).select("ord", "contract_id")


def dedupe_snapshot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving row per contract and per client key in the newest exports."""
    contracts, subs = _tables(spark, base_dir, "contract_snapshots", "subscriber_snapshots")

    def last_rows(df, name, key):
        k = latest_by_name(df).select("ord", blank(key).alias("key"))
        return keep_last(k, ["key"]).select(F.lit(name).alias("table_name"), "key", "ord")

    return last_rows(contracts, "contract_snapshots", "contract_id").unionByName(
        last_rows(subs, "subscriber_snapshots", "client_id"))


def filter_billable_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surviving invoices with a client ID; the job fails when none remain."""
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    require_billable(inv)
    return surviving_invoices(inv).filter(F.col("client_id") != "").select("ord", "client_id")


def _totals(spark, base_dir, latest=LATEST_FIELDS):
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    return client_totals(billable_invoices(inv), latest)


def join_invoice_context(spark: SparkSession, base_dir: str) -> DataFrame:
    inv, contracts, subs = _tables(spark, base_dir, "invoice_rows", "contract_snapshots", "subscriber_snapshots")
    contracts, subs = newest_exports(contracts, subs)
    clients = client_rows(subs).select(F.col("client_key").alias("client_id"), F.col("ord").alias("client_ord"))
    rows = invoice_context(surviving_invoices(inv), contract_attributes(contracts), clients)
    return rows.select("ord", "client_id", "contract_id", "plan", "contract_state", "client_ord")


def latest_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _totals(spark, base_dir)
    return t.select("client_id", F.col("latest.ord").alias("latest_ord"),
                    F.col("latest.is_paid").alias("latest_paid"),
                    F.col("latest.contract_id").alias("main_contract"))


def last_known_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _totals(spark, base_dir)
    return t.select("client_id", "last_issued", "last_due1", "last_due2")


def client_payment_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _totals(spark, base_dir)
    return t.select("client_id", "invoices", "paid_invoices", "total_paid")


def client_paid_months(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _totals(spark, base_dir)
    return t.select("client_id", "paid_months", "last_paid_month")


def client_debt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice balance total plus the client export's unpaid count and balance."""
    inv, subs = _tables(spark, base_dir, "invoice_rows", "subscriber_snapshots")
    t = billable_invoices(inv).groupBy("client_id").agg(money_sum("balance_value").alias("balance_total"))
    clients = client_attributes(latest_by_name(subs))
    out = t.join(clients, "client_id", "left")
    matched = F.col("client_ord").isNotNull()
    return out.select(
        "client_id", "balance_total",
        F.when(matched, whole_number("client_unpaid_invoices")).otherwise(F.lit(0).cast("bigint")).alias("unpaid_count"),
        F.when(matched, parse_amount("client_unpaid_balance")).otherwise(F.lit(0.0)).alias("unpaid_balance"))


def client_distinct_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's contracts, contract states and plans, in order of first appearance.

    Invoices are deduplicated once, into the clients' contracts, which are
    stored: both the lists and the clients without any value follow from them.
    """
    inv, contracts = _tables(spark, base_dir, "invoice_rows", "contract_snapshots")
    pairs = saved(client_contracts(billable_invoices(inv)))
    lists = client_distinct_lists(pairs, contract_attributes(latest_by_name(contracts)))
    return with_lists(pairs.select("client_id").distinct(), lists).select("client_id", *LIST_COLUMNS)


def resolve_account(spark: SparkSession, base_dir: str) -> DataFrame:
    inv, contracts, subs, reg = _tables(spark, base_dir, "invoice_rows", "contract_snapshots",
                                        "subscriber_snapshots", "registry_docs")
    contracts, subs = newest_exports(contracts, subs)
    return resolve_accounts(client_contracts(billable_invoices(inv)), client_attributes(subs), contract_emails(contracts),
                            email_index(reg), national_id_index(reg))


def next_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _totals(spark, base_dir)
    return t.select("client_id", nearest_to_day("last_due1", "last_due2", CUTOFF_DAY).alias("next_cutoff"))


def arrears_status_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _totals(spark, base_dir)
    return t.select("client_id", arrears_status("latest.is_paid", "last_due1", "last_due2", as_of).alias("status"))


def clients_in_arrears(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients in arrears on ``as_of``, with what each has paid and its last second due date.

    The first due date never puts a client in arrears, so none is looked up.
    """
    t = _totals(spark, base_dir, latest=["is_paid"])
    status = arrears_status("latest.is_paid", F.lit(None), "last_due2", as_of)
    return t.filter(status == IN_ARREARS).select("client_id", "invoices", "paid_invoices",
                                                 "total_paid", "last_due2")


def billing_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-client billing and arrears report (fails on an empty billable set)."""
    inv, contracts, subs, reg = _tables(spark, base_dir, "invoice_rows", "contract_snapshots",
                                        "subscriber_snapshots", "registry_docs")
    return billing_report_frame(inv, contracts, subs, reg, as_of, fail_when_empty=True)


def billing_layout_sorted(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report laid out under its delivery headers, in report order."""
    inv, contracts, subs, reg = _tables(spark, base_dir, "invoice_rows", "contract_snapshots",
                                        "subscriber_snapshots", "registry_docs")
    rep = billing_report_frame(inv, contracts, subs, reg, as_of, fail_when_empty=True)
    return rep.select(*[F.col(c).alias(h) for c, h in REPORT_HEADERS])


def billing_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Void, paid and unpaid rows of the billed export, before deduplication."""
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    s = status_key("status")
    return billed_export(inv).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(s == "ANULADO").alias("void"),
        F.count_if(s == "PAGADO").alias("paid"),
        F.count_if((s != "ANULADO") & (s != "PAGADO")).alias("unpaid"))


def first_valid_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """First usable contact number among a client's phone and mobile."""
    (subs,) = _tables(spark, base_dir, "subscriber_snapshots")
    return subs.select("ord", first_valid("phone", "mobile").alias("contact"))


def unbilled_contract_months(spark: SparkSession, base_dir: str, first: str = "2024-01", last: str = "2026-04") -> DataFrame:
    """Months from ``first`` to ``last`` in which an enabled contract was due but never invoiced.

    A contract is due from the month it started in (or was created in, or
    else from ``first``).  Any surviving invoice for it bills its month,
    whoever the client; void ones don't.
    """
    inv, contracts = _tables(spark, base_dir, "invoice_rows", "contract_snapshots")
    enabled = enabled_contracts(latest_by_name(contracts)).withColumn("key", id_key("contract_id"))
    begins = F.coalesce(parse_day_first("start_date"), parse_day_first("created_at")).cast("date")
    begins = F.greatest(F.trunc(begins, "month"), F.lit(f"{first}-01").cast("date"))
    final = F.lit(f"{last}-01").cast("date")
    due = (keep_last(enabled.filter(F.col("key") != ""), ["key"])
           .select(F.col("key").alias("contract_id"), id_key("client_id").alias("client_id"),
                   blank("frequency").alias("frequency"), begins.alias("begins"))
           .filter(F.col("begins") <= final)
           .select("*", F.explode(F.sequence("begins", final, F.expr("interval 1 month"))).alias("month"))
           .withColumn("period", F.date_format("month", "yyyy-MM")))
    # One invoice bills a contract's month, so one is kept of each: they lie as the join needs them, without another shuffle.
    invoices = inv.withColumn("billed_contract", id_key("contract_id"))
    billed = surviving_invoices(invoices, ["billed_contract", "period"]).select(F.col("billed_contract").alias("contract_id"), "period")
    return due.join(billed, ["contract_id", "period"], "left_anti").select("contract_id", "period", "client_id", "frequency")


def receivables_ageing(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each client owes on ``as_of``, by how many days it is overdue; credits count against their own column.

    An invoice is due on its second due date, or else its first; without
    either its balance is ``undated``.
    """
    (inv,) = _tables(spark, base_dir, "invoice_rows")
    due = F.coalesce("due2", "due1").cast("date")
    rows = billable_invoices(inv).select("client_id", "balance_value", due.alias("due"), F.datediff(_as_date(as_of), due).alias("age"))
    age, owed = F.col("age"), F.col("balance_value")
    columns = {"not_due": age <= 0, "days_1_30": age.between(1, 30), "days_31_60": age.between(31, 60),
               "days_61_90": age.between(61, 90), "days_over_90": age > 90, "undated": age.isNull()}
    return rows.filter(owed != 0).groupBy("client_id").agg(
        money_sum("balance_value").alias("total"), *[money_sum(F.when(c, owed)).alias(name) for name, c in columns.items()],
        F.min(F.when((owed > 0) & (age > 0), F.col("due"))).alias("oldest_due"))


def fold_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    (subs,) = _tables(spark, base_dir, "subscriber_snapshots")
    return subs.select("ord", fold_key("name").alias("key"))
