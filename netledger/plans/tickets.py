"""Service-ticket (PQRS) matrix per account.

Each help-desk ticket is given an account (through the email index), a
contract month (1..24 from the contract start) and one of four categories.
Kept tickets are listed per account, month and category -- and once more
under the ``pqr`` total -- as ticket numbers joined in export order.  The
report has one row per known account: the account, then 24 months of five
cells each; accounts without tickets get blank cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.text import blank, email_key, map_lookup
from netledger.functions.values import first_dmy_date, parse_day_first
from netledger.operators.numbering import positions
from netledger.sources.registry import email_index
from netledger.sources.sinks import output_root, write_dated_report
from netledger.storage import saved
from netledger.tables import read_table, table_key

CONTRACT_START = dt.date(2025, 12, 1)
CONTRACT_MONTHS = 24

TOTAL = "pqr"
CATEGORIES = ["disponibilidad", "velocidad", "falla_cpe", "traslado"]
CELLS = [TOTAL] + CATEGORIES
REPORT_ORDER = ["is_extra", "account_id"]
DEFAULT_CATEGORY = "disponibilidad"

# Positions in the export whose tickets are joined at once.
RANGE = 1 << 16

# Free ticket labels (stripped, lower-cased; accents matter) and their category.
CATEGORY_LABELS = {
    "sin servicio": "disponibilidad",
    "servicio intermitente": "disponibilidad",
    "disponibilidad": "disponibilidad",
    "caída de servicio": "disponibilidad",
    "lentitud": "velocidad",
    "velocidad": "velocidad",
    "velocidad baja": "velocidad",
    "baja velocidad": "velocidad",
    "falla en red": "falla_cpe",
    "falla cpe": "falla_cpe",
    "falla en red interna": "falla_cpe",
    "falla equipo": "falla_cpe",
    "soporte técnico": "falla_cpe",
    "traslado": "traslado",
    "solicitud de traslado": "traslado",
    "cambio de dirección": "traslado",
}


def ticket_category(c) -> Column:
    return map_lookup(F.lower(blank(c)), CATEGORY_LABELS, DEFAULT_CATEGORY)


def contract_month(c, start: dt.date = CONTRACT_START, months: int = CONTRACT_MONTHS) -> Column:
    """Contract month (1 = the start month) of the first ``dd/mm/yyyy`` in the text; 0 if none or out of range."""
    d = first_dmy_date(c)
    k = (F.year(d) - start.year) * 12 + F.month(d) - start.month + 1
    return F.when(d.isNotNull() & (k >= 1) & (k <= months), k).otherwise(F.lit(0)).cast("int")


def month_label(k, start: dt.date = CONTRACT_START) -> Column:
    """Header label of contract month ``k``: ``MES k``, a newline, ``MMM yyyy`` upper-cased."""
    kc = F.col(k) if isinstance(k, str) else k
    d = F.add_months(F.lit(start), kc - 1)
    return F.concat(F.lit("MES "), kc.cast("string"), F.lit("\n"), F.upper(F.date_format(d, "MMM yyyy")))


def keyed_tickets(tickets: DataFrame, start: dt.date = CONTRACT_START, months: int = CONTRACT_MONTHS) -> DataFrame:
    """What a ticket says by itself: ``ord``, ``ticket_no``, ``email_key``, ``month`` and ``category``."""
    return tickets.select("ord", blank("ticket_no").alias("ticket_no"), email_key("email").alias("email_key"),
                          contract_month("created_at", start, months).alias("month"),
                          ticket_category("category").alias("category"))


def with_accounts(keyed: DataFrame, idx: DataFrame) -> DataFrame:
    """Keyed tickets with ``account_id`` ("" when unknown) and reject flags."""
    lookup = idx.select(F.col("key").alias("email_key"), "account_id")
    out = keyed.join(lookup, "email_key", "left")
    account = F.when(F.col("email_key") == "", F.lit("")).otherwise(F.coalesce("account_id", F.lit("")))
    out = out.withColumn("account_id", account)
    return out.withColumns({"no_account": F.col("account_id") == "",
                            "out_of_range": F.col("month") == 0}) \
              .withColumn("kept", ~F.col("no_account") & ~F.col("out_of_range"))


def enriched_tickets(tickets: DataFrame, idx: DataFrame, start: dt.date = CONTRACT_START,
                     months: int = CONTRACT_MONTHS) -> DataFrame:
    """Tickets with ``account_id`` ("" when unknown), ``month``, ``category`` and reject flags."""
    return with_accounts(keyed_tickets(tickets, start, months), idx)


def ticket_lists(enriched: DataFrame) -> DataFrame:
    """Ticket numbers per (account, month, category), plus the ``pqr`` total list.

    Each kept ticket appears under its category and under ``pqr``; numbers are
    joined with ``", "`` in export order, duplicates kept.  They are first
    joined within ranges of ``RANGE`` positions, so that no task sorts all
    tickets of an account that has a large share of them.
    """
    def joined(rows, keys, order):
        items = F.array_sort(F.collect_list(F.struct(order, "tickets")))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(items, lambda x: x["tickets"]), ", ").alias("tickets"))

    kept = enriched.filter("kept")
    exploded = kept.select("account_id", "month", "ord", F.col("ticket_no").alias("tickets"), F.floor(F.col("ord") / RANGE).alias("range"),
                           F.explode(F.array(F.lit(TOTAL), F.col("category"))).alias("category"))
    cell = ["account_id", "month", "category"]
    return joined(joined(exploded, [*cell, "range"], "ord"), cell, "range")


def ticket_arrays(lists: DataFrame, months: int = CONTRACT_MONTHS, empty: str | None = None) -> DataFrame:
    """One row per account with a 24-cell array per category (cell k is month k).

    The per-account list entries (at most months x 5) become a map keyed by
    category and month, and each array reads its cells from that map.
    """
    per_account = lists.groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.concat(F.col("category"), F.lit(":"), F.col("month").cast("string")), F.col("tickets")))).alias("m"))
    ks = F.sequence(F.lit(1), F.lit(months))

    def cells(cat):
        arr = F.transform(ks, lambda k: F.try_element_at(F.col("m"), F.concat(F.lit(cat + ":"), k.cast("string"))))
        if empty is not None:
            arr = F.transform(arr, lambda v: F.coalesce(v, F.lit(empty)))
        return arr.alias(cat)

    return per_account.select("account_id", *[cells(c) for c in CELLS])


def shown_accounts(idx: DataFrame, lists: DataFrame) -> DataFrame:
    """Accounts the matrix shows: those of the index and, with ``is_extra``, any other listed ones."""
    known = idx.select("account_id").filter(F.col("account_id") != "").distinct()
    extra = lists.select("account_id").distinct().join(known, "account_id", "left_anti")
    return known.withColumn("is_extra", F.lit(False)).unionByName(extra.withColumn("is_extra", F.lit(True)))


def account_universe(idx: DataFrame, lists: DataFrame) -> DataFrame:
    """The shown accounts with their place in the report: index accounts sorted, then the others, sorted."""
    return positions(shown_accounts(idx, lists), REPORT_ORDER).select("account_id", "position")


def account_spine(accounts: DataFrame, arrays: DataFrame, months: int = CONTRACT_MONTHS) -> DataFrame:
    """Every row of ``accounts`` with its 24x5 cells; blank cells where it has no tickets."""
    blank_cells = F.array_repeat(F.lit(""), months)
    out = accounts.join(arrays, "account_id", "left")
    return out.select(*accounts.columns,
                      *[F.transform(F.coalesce(F.col(c), blank_cells), lambda v: F.coalesce(v, F.lit(""))).alias(c)
                        for c in CELLS])


def matrix_report(tickets: DataFrame, registry_docs: DataFrame, start: dt.date = CONTRACT_START,
                  months: int = CONTRACT_MONTHS) -> DataFrame:
    """The ticket matrix for every shown account; ``REPORT_ORDER`` sorts it.

    The lists give both the cells and the accounts, so they are stored once.
    """
    idx = email_index(registry_docs)
    lists = saved(ticket_lists(enriched_tickets(tickets, idx, start, months)))
    return account_spine(shown_accounts(idx, lists), ticket_arrays(lists, months), months)


def wide_layout(matrix: DataFrame, months: int = CONTRACT_MONTHS, start: dt.date = CONTRACT_START) -> DataFrame:
    """The written form: account, then for months 1..24 the five cells, one column each."""
    cols = [F.col("account_id").alias("ID CUENTA")]
    for k in range(1, months + 1):
        d = dt.date(start.year + (start.month - 1 + k - 1) // 12, (start.month - 1 + k - 1) % 12 + 1, 1)
        label = f"MES {k} {d.strftime('%b').upper()} {d.year}"
        cols += [F.col(c)[k - 1].alias(f"{label} {c}") for c in CELLS]
    return matrix.orderBy(*REPORT_ORDER).select(*cols)


# --------------------------------------------------------------------------
# Jobs over a folder of input tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------

def _inputs(spark, base):
    return read_table(spark, base, "ticket_exports"), read_table(spark, base, "registry_docs")


def lookup_ticket_account(spark: SparkSession, base_dir: str) -> DataFrame:
    t, reg = _inputs(spark, base_dir)
    return enriched_tickets(t, email_index(reg)).select("ord", "account_id")


def categorize_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_table(spark, base_dir, "ticket_exports")
    return t.select("ord", ticket_category("category").alias("category"))


def contract_month_index(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_table(spark, base_dir, "ticket_exports")
    return t.select("ord", contract_month("created_at").alias("month"))


def filter_reportable_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    t, reg = _inputs(spark, base_dir)
    return enriched_tickets(t, email_index(reg)).select("ord", "kept", "no_account", "out_of_range")


def ticket_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t, reg = _inputs(spark, base_dir)
    return ticket_lists(enriched_tickets(t, email_index(reg)))


def label_contract_months(spark: SparkSession, base_dir: str) -> DataFrame:
    lists = ticket_lists_job(spark, base_dir)
    return lists.select("account_id", "month", "category", month_label("month").alias("label"))


def ticket_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return ticket_arrays(ticket_lists_job(spark, base_dir))


def account_universe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t, reg = _inputs(spark, base_dir)
    idx = email_index(reg)
    return account_universe(idx, ticket_lists(enriched_tickets(t, idx)))


def account_spine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t, reg = _inputs(spark, base_dir)
    return matrix_report(t, reg).select("account_id", *CELLS)


def ticket_matrix_report(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    """Ticket matrix of every email-index account (arrays of 24 cells per category), written as the report of ``as_of``.

    An empty ticket export gives no report and no rows.
    """
    t, reg = _inputs(spark, base_dir)
    matrix = matrix_report(t, reg)
    if t.isEmpty():
        return matrix.select("account_id", *CELLS).limit(0)
    matrix = saved(matrix)
    write_dated_report(wide_layout(matrix), output_root(spark, f"reports/{table_key(base_dir)}"), "ticket_matrix", as_of)
    return matrix.select("account_id", *CELLS)


def ticket_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t, reg = _inputs(spark, base_dir)
    idx = email_index(reg)
    e = enriched_tickets(t, idx)
    counts = e.agg(F.count(F.lit(1)).alias("tickets"), F.count_if("kept").alias("kept"),
                   F.count_if("no_account").alias("no_account"), F.count_if("out_of_range").alias("out_of_range"))
    with_tickets = e.filter("kept").select("account_id").distinct().withColumn("has", F.lit(True))
    accounts = shown_accounts(idx, with_tickets).join(with_tickets, "account_id", "left")
    acc = accounts.agg(F.count_if(F.col("has").isNotNull()).alias("accounts_with_tickets"),
                  F.count_if(F.col("has").isNull()).alias("accounts_without_tickets"))
    return _one_row_pair(counts, acc)


def _one_row_pair(a: DataFrame, b: DataFrame) -> DataFrame:
    """Place two single-row aggregates side by side.

    Each is padded with the other's columns as nulls, the two rows are
    stacked, and one more aggregate keeps the non-null value of each column.
    """
    cols = a.columns + b.columns
    pad = {c: t for c, t in a.dtypes + b.dtypes}
    left = a.select(*[F.col(c) if c in a.columns else F.lit(None).cast(pad[c]).alias(c) for c in cols])
    right = b.select(*[F.col(c) if c in b.columns else F.lit(None).cast(pad[c]).alias(c) for c in cols])
    return left.unionByName(right).agg(*[F.max(c).alias(c) for c in cols])


def ticket_service_levels(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 4, 30)) -> DataFrame:
    """Per month of creation and category: tickets resolved on time, late or overdue at ``as_of``, and the median hours taken.

    A ticket is resolved when it was finished, or else closed.
    """
    t = read_table(spark, base_dir, "ticket_exports")
    created, due = parse_day_first("created_at"), parse_day_first("due_at")
    t = t.select(created.alias("created"), due.alias("due"), ticket_category("category").alias("category"),
                 F.coalesce(parse_day_first("finished_at"), parse_day_first("closed_at")).alias("done"))
    month = F.coalesce(F.date_format(F.col("created").cast("date"), "yyyy-MM"), F.lit("")).alias("month")
    clock = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)  # wall-clock times: no zone, no gaps
    seconds = F.datediff("done", "created").cast("bigint") * 86400 + clock("done") - clock("created")
    return t.groupBy(month, "category").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("done").alias("resolved"),
        F.count_if(F.col("done") <= F.col("due")).alias("on_time"), F.count_if(F.col("done") > F.col("due")).alias("late"),
        F.count_if(F.col("done").isNull() & (F.col("due") < F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))).alias("overdue"),
        (F.median(seconds) / 3600).alias("median_hours"))


def scan_optional_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticket export as blank-filled text, or an empty table when absent."""
    from netledger.sources.files import read_optional_table
    return read_optional_table(spark, f"{base_dir.rstrip('/')}/ticket_exports.parquet")
