"""Saved portal pages: listing tables and contract detail pages.

The provider portal is read from pages saved as HTML (``page_id``, ``url``,
``kind``, ``period``, ``fetched_at``, ``html``).  Listings are flat
``table > tbody > tr > td`` grids, so rows and cells are cut with regular
expressions inside Spark; inner tags are removed and the common entities
decoded.  Nested tables and script-rendered content are out of scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions.text import blank, strip
from netledger.functions.values import reporting_period
from netledger.operators.snapshots import keep_last

_TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody>"
_TR = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td>"
_LI = r"(?is)<li\b[^>]*>(.*?)</li>"
_PULL_RIGHT = r"""(?is)<span\b[^>]*class\s*=\s*["'][^"']*\bpull-right\b[^"']*["'][^>]*>(.*?)</span>"""

# Entities decoded in cell text; ``&amp;`` goes last so that an escaped
# entity such as ``&amp;lt;`` decodes only once.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
            ("&amp;", "&")]

# Field names of each listing, in cell order.
LISTING_FIELDS = {
    "orders": ["id", "client", "created", "completed", "technician", "serial"],
    "tickets": ["id", "client", "type", "subject", "created", "state", "priority"],
    "invoices": ["id", "client", "issued", "amount", "payment_state"],
}
# The field whose dd/MM/yyyy date places a listing row in a month.
LISTING_DATE_FIELD = {"orders": "created", "tickets": "created", "invoices": "issued"}

# Inventory listing: serial is cell 3 and the location ("... Contrato: N") cell 7.
INVENTORY_MIN_CELLS = 9
INVENTORY_SERIAL_CELL = 3
INVENTORY_LOCATION_CELL = 7


def cell_text(c: Column) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded, stripped."""
    t = F.regexp_replace(c, r"<[^>]*>", "")
    for ent, ch in ENTITIES:
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return strip(t)


def table_rows(pages: DataFrame, raw: bool = False) -> DataFrame:
    """One row per ``tbody tr``: ``page_id``, ``row_no`` (1-based on the page), ``cells``.

    Cells are cut before a page is split into rows, so that no filter on them cuts them again.  With ``raw`` they are left
    as HTML, for readers that need the text of a few.
    """
    bodies = F.regexp_extract_all(F.col("html"), F.lit(_TBODY), 1)
    trs = F.flatten(F.transform(bodies, lambda b: F.regexp_extract_all(b, F.lit(_TR), 1)))
    cut = lambda tr: F.regexp_extract_all(tr, F.lit(_TD), 1)
    cells = F.transform(trs, cut if raw else lambda tr: F.transform(cut(tr), cell_text))
    rows = pages.select("page_id", F.posexplode(cells).alias("pos", "cells"))
    return rows.select("page_id", (F.col("pos") + 1).cast("int").alias("row_no"), "cells")


def listing_rows(pages: DataFrame, kinds=("orders", "tickets", "invoices", "inventory"), raw: bool = False) -> DataFrame:
    """Table rows of listing pages of the given kinds (``kind`` column kept)."""
    chosen = pages.filter(F.col("kind").isin(*kinds))
    rows = table_rows(chosen.select("page_id", "html"), raw)
    return rows.join(chosen.select("page_id", "kind", "fetched_at"), "page_id")


def period_listings(pages: DataFrame, period: str | None = None) -> DataFrame:
    """Order, ticket and invoice rows as named fields, optionally for one ``yyyy-MM``."""
    rows = listing_rows(pages, tuple(LISTING_FIELDS)).withColumn("n", F.size("cells"))
    parts = []
    for kind, fields in LISTING_FIELDS.items():
        k = rows.filter((F.col("kind") == kind) & (F.col("n") >= len(fields)))
        fmap = F.map_from_arrays(F.array(*[F.lit(f) for f in fields]),
                                 F.slice("cells", 1, len(fields)))
        k = k.select("kind", "page_id", "row_no", "fetched_at",
                     F.col("cells")[0].alias("id"), F.col("cells")[1].alias("client"), fmap.alias("fields"))
        if period:
            date_text = F.col("fields")[LISTING_DATE_FIELD[kind]]
            d = F.regexp_extract(date_text, r"^(\d{1,2})/(\d{1,2})/(\d{4})", 0)
            parsed = F.try_to_date(d, F.lit("d/M/yyyy"))
            k = k.filter(F.date_format(parsed, "yyyy-MM") == period)
        parts.append(k)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inventory_serials(pages: DataFrame) -> DataFrame:
    """Contract to device serial from the inventory listing; the last row wins.

    Rows need at least nine cells, a serial in cell 3 that is not blank or
    ``nan``, and ``Contrato: <digits>`` in cell 7.  "Last" is by page, then
    row position.
    """
    rows = listing_rows(pages, ("inventory",), raw=True).filter(F.size("cells") >= INVENTORY_MIN_CELLS)
    serial = cell_text(F.get("cells", F.lit(INVENTORY_SERIAL_CELL)))
    contract = F.regexp_extract(cell_text(F.get("cells", F.lit(INVENTORY_LOCATION_CELL))), r"(?i)Contrato:\s*(\d+)", 1)
    cand = rows.select("page_id", "row_no", "fetched_at", serial.alias("serial"), contract.alias("contract_id")) \
               .filter((F.col("serial") != "") & (F.lower("serial") != "nan") & (F.col("contract_id") != ""))
    return keep_last(cand, ["contract_id"], F.struct("page_id", "row_no"))


def contract_details(pages: DataFrame) -> DataFrame:
    """End date and suspension reason from saved contract detail pages."""
    c = pages.filter(F.col("kind") == "contract")
    items = F.regexp_extract_all(F.col("html"), F.lit(_LI), 1)

    def value_after(label: str) -> Column:
        hit = F.filter(items, lambda li: F.contains(cell_text(li), F.lit(label)))
        first = F.get(hit, 0)
        return F.coalesce(cell_text(F.regexp_extract(first, _PULL_RIGHT, 1)), F.lit(""))

    return c.select("page_id", "fetched_at", F.regexp_extract("url", r"/contracts/(\d+)", 1).alias("contract_id"),
                    value_after("Fecha de finalización").alias("end_date"),
                    value_after("Motivo").alias("suspension_reason"))


def page_periods(pages: DataFrame, grace_days: int = 5) -> DataFrame:
    """Reporting month of each saved page: fetch date minus the grace days."""
    return pages.select("page_id", reporting_period("fetched_at", grace_days).alias("period"))


def extraction_records(pages: DataFrame) -> DataFrame:
    """The portal extraction as one table: serials, orders, tickets and invoices.

    Serials carry the period and time of the latest inventory page; listing
    rows those of their own page.
    """
    listings = period_listings(pages).select(
        F.col("kind").alias("entity"), reporting_period("fetched_at").alias("period"),
        F.col("id").alias("key"), F.col("fetched_at").alias("extracted_at"))
    inv = pages.filter(F.col("kind") == "inventory")
    latest = inv.agg(F.max(F.struct("fetched_at", "page_id"))).scalar()["fetched_at"]
    serials = inventory_serials(pages).select(
        F.lit("serials").alias("entity"), reporting_period(latest).alias("period"),
        F.col("contract_id").alias("key"), latest.alias("extracted_at"))
    return serials.unionByName(listings)
