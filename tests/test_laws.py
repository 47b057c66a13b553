"""Laws the jobs promise, and the cleansing expressions against plain Python on generated text."""

import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netledger.functions.text import blank, email_key, fold_key, id_key, national_id_key, phone_digits
from netledger.functions.values import parse_amount, parse_day_first
from netledger.plans import billing, monthly, tickets, weekly
from tests.test_brute_force import amount, day_first, fold

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


# -- idempotence -----------------------------------------------------------------

@pytest.mark.parametrize("fn", [blank, fold_key, id_key, national_id_key, email_key, phone_digits])
def test_cleansing_is_idempotent(spark, base, fn):
    subs = spark.read.parquet(os.path.join(base, "subscriber_snapshots.parquet"))
    cols = ["name", "email", "national_id", "phone", "mobile", "client_id"]
    once = subs.select(*[fn(c).alias(c) for c in cols])
    twice = once.select(*[fn(c).alias(c) for c in cols])
    assert once.exceptAll(twice).isEmpty()


def test_fold_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("José Ñúñez",), ("jose nunez",), ("JOSÉ  ÑUÑEZ",)], "name string")
    assert {r[0] for r in df.select(fold_key("name")).collect()} == {"JOSE NUNEZ"}


# -- counts that must add up -----------------------------------------------------

def test_billing_run_summary_adds_up(spark, base):
    r = billing.billing_run_summary(spark, base).first()
    assert r["rows"] == r["void"] + r["paid"] + r["unpaid"]


def test_weekly_run_summary_adds_up(spark, base):
    r = weekly.weekly_run_summary(spark, base).first()
    assert r["total"] == r["already_seen"] + r["new_rows"]
    assert r["new_rows"] == weekly.anti_join_seen(spark, base).count()


def test_paid_invoices_never_exceed_invoices(spark, base):
    assert billing.client_payment_totals(spark, base).filter("paid_invoices > invoices").isEmpty()


def test_status_counts_never_exceed_totals(spark, base):
    u = monthly.user_status_counts_job(spark, base)
    assert u.filter("activos + suspendidos + retirados + sustitutos + pendientes_instalacion > total").isEmpty()
    assert monthly.complaint_details_job(spark, base).filter("detailed > total").isEmpty()


def test_seen_ids_only_grow(spark, base):
    from netledger.sources.registry import seen_national_ids
    reg = spark.read.parquet(os.path.join(base, "registry_docs.parquet"))
    grown = weekly.accumulate_seen_ids(spark, base)
    assert seen_national_ids(reg).exceptAll(grown).isEmpty()
    assert grown.count() == grown.distinct().count()


def test_account_numbers_form_one_range(spark, base):
    nos = [r[0] for r in weekly.assign_account_ids(spark, base).select("account_no").collect()]
    assert len(nos) == len(set(nos))
    assert not nos or max(nos) - min(nos) + 1 == len(nos)


def test_pqr_list_holds_exactly_the_category_tickets(spark, base):
    lists = tickets.ticket_lists_job(spark, base).collect()
    by = {}
    for r in lists:
        by.setdefault((r["account_id"], r["month"]), {})[r["category"]] = r["tickets"].split(", ")
    for cells in by.values():
        cats = sorted(t for c, ts in cells.items() if c != "pqr" for t in ts)
        assert sorted(cells["pqr"]) == cats


def test_reportable_flags_agree(spark, base):
    f = tickets.filter_reportable_tickets(spark, base)
    assert f.filter(F.col("kept") != (~F.col("no_account") & ~F.col("out_of_range"))).isEmpty()


def test_month_labels_are_shared_by_a_month(spark, base):
    labels = tickets.label_contract_months(spark, base)
    assert labels.groupBy("month").agg(F.countDistinct("label").alias("n")).filter("n > 1").isEmpty()


# -- parsers against plain Python on generated text ------------------------------

# Made-up money and date texts: digits, separators, currency marks, spaces and stray letters.
MONEY = st.text(alphabet="0123456789.,-$ COPabc ", max_size=16)
DATES = st.one_of(
    st.from_regex(r"\A\s?\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{2}(:\d{2})?)?\s?\Z"),
    st.from_regex(r"\A\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}(:\d{2})?)?\Z"),
    st.text(alphabet="0123456789/-: T", max_size=20))
NAMES = st.text(alphabet="abcñÑáÉüºª½ﬁ-/ .,'Ab1", max_size=20)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn("v")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(MONEY, min_size=1, max_size=200))
def test_amounts_match_plain_python(spark, values):
    got = _spark_values(spark, values, parse_amount)
    assert [round(g, 6) for g in got] == [round(amount(v), 6) for v in values]


@SETTINGS
@given(st.lists(DATES, min_size=1, max_size=200))
def test_dates_match_plain_python(spark, values):
    assert _spark_values(spark, values, parse_day_first) == [day_first(v) for v in values]


@SETTINGS
@given(st.lists(NAMES, min_size=1, max_size=200))
def test_folding_matches_plain_python(spark, values):
    assert _spark_values(spark, values, fold_key) == [fold(v) for v in values]


def test_phone_examples(spark):
    values = ["573000000001.0", "57 300 000 0001", "(300) 000-0001", "+573000000001", "5730000001", None, " nan "]
    got = _spark_values(spark, values, phone_digits)
    assert got == ["3000000001"] * 4 + ["5730000001", "", "nan"]
    assert all(re.fullmatch(r"[0-9a-z]*", g) for g in got)
