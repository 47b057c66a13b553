"""What weekly runs have reported: one commit per orders export.

A commit holds the numbered subscriber records of one export.  The people already reported, the last account number and the
account indexes all follow from the saved registry documents and the commits, so no state of its own can fall out of step.
Nothing is overwritten: a run that is lost while it writes leaves no commit, and of two runs over one export the first complete
one counts, so a number that was given out never changes.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.sources.registry import last_account_no, seen_national_ids
from netledger.storage import complete_versions, new_version

RECORD_FIELDS = ["order_id", "client_id", "contract_id", "national_id", "custom_id", "full_name", "email", "phone", "mobile", "address",
                 "address_extra", "neighbourhood", "zone", "latitude", "longitude", "install_date", "contract_status", "mac_address", "plan",
                 "stratum", "end_date", "suspension_cause", "serial", "national_key", "account_id", "source_file"]
SCHEMA = f"ord bigint, account_no bigint, {', '.join(f'{name} string' for name in RECORD_FIELDS)}"


class WeeklyLedger(NamedTuple):
    spark: SparkSession
    folder: str
    registry_docs: DataFrame

    def commits(self) -> dict[str, str]:
        """The path of each export's commit."""
        found = {}
        for path in complete_versions(self.spark, f"{self.folder.rstrip('/')}/*"):
            found.setdefault(unquote(path.rsplit("/", 2)[1]), path)
        return found

    def commit(self, name: str, records: DataFrame) -> None:
        columns = [field.split()[0] for field in SCHEMA.split(", ")]
        records.select(*columns).write.parquet(new_version(f"{self.folder.rstrip('/')}/{quote(name, safe='')}"))

    def records(self, *names: str) -> DataFrame:
        """The numbered records of the named commits, or of all."""
        found = self.commits()
        paths = [found[name] for name in names or found if name in found]
        return self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)

    def seen(self) -> DataFrame:
        """Distinct ``national_id`` of everybody reported so far."""
        return seen_national_ids(self.registry_docs).union(self.records().select("national_key")).distinct()

    def last_no(self) -> int:
        last = self.records().agg(F.max("account_no").alias("last_no")).union(last_account_no(self.registry_docs))
        return last.agg(F.max("last_no")).first()[0]
