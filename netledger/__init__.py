"""Spark-native subscriber reporting for internet service providers.

The package turns raw exports of an ISP's subscriber-management product
(orders, contracts, clients, invoices, help-desk tickets, device inventory)
and the monthly submissions of a subsidised-connectivity programme into the
reports such a provider delivers: weekly installation reports with stable
account numbers, per-client billing and arrears reports, service-ticket
matrices and validated monthly compliance documents.

Every job is a lazy DataFrame plan built from Spark's own operators:

* ``netledger.functions`` -- column expressions that cleanse text, money,
  dates, phones and identities.
* ``netledger.sources`` -- readers for stacked snapshots, raw export files,
  saved state documents and saved portal pages, plus the report sinks.
* ``netledger.operators`` -- reusable relational steps: latest snapshot,
  keep-last deduplication, gapless numbering, list aggregation.
* ``netledger.plans`` -- the report jobs (billing, weekly, tickets, monthly).
* ``netledger.streaming`` -- incremental and streaming forms of the jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
