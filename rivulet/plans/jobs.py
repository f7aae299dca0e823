"""Batch jobs that write their results: cleaned tables with quarantines, next snapshots,
JSON envelopes and next accounts tables.

Each takes the input folder and an output folder that must not exist yet; outputs are
written under it, never over the inputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rivulet.operators import accounts as A
from rivulet.operators import changefeed, readings
from rivulet.sinks.tables import write_quarantine, write_snapshot
from rivulet.sources.tables import read_table


def clean_readings(spark: SparkSession, folder: str, out: str) -> None:
    """``out/readings`` (kept, ids normalised) and ``out/quarantine`` (rejects with reason)."""
    kept, rejects = readings.clean_readings(read_table(spark, folder, "readings"))
    write_snapshot(kept, f"{out}/readings")
    write_quarantine(rejects, f"{out}/quarantine")


def dedupe_readings(spark: SparkSession, folder: str, out: str) -> None:
    """``out/readings``: readings without re-deliveries."""
    write_snapshot(readings.dedupe_readings(read_table(spark, folder, "readings")), f"{out}/readings")


def account_quality(spark: SparkSession, folder: str, out: str) -> None:
    """``out/report`` (uid, rule) and ``out/quarantine`` (the failing accounts, with their rules)."""
    acc = read_table(spark, folder, "accounts")
    report = A.account_rules(acc)
    write_snapshot(report, f"{out}/report")
    failing = report.groupBy("uid").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    write_quarantine(acc.join(failing, "uid", "inner"), f"{out}/quarantine")


def apply_schedule_changes(spark: SparkSession, folder: str, out: str) -> None:
    """``out/schedules`` (next snapshot), ``out/rejects`` and ``out/affected`` (rows changed per op)."""
    applied = changefeed.apply_changes(read_table(spark, folder, "schedules"),
                                       read_table(spark, folder, "schedule_changes"))
    write_snapshot(applied.snapshot, f"{out}/schedules")
    write_quarantine(applied.rejects, f"{out}/rejects")
    write_snapshot(changefeed.affected_per_op(applied.events), f"{out}/affected")


def login_envelopes(spark: SparkSession, folder: str, out: str) -> None:
    """``out/envelopes`` as JSON lines (one per answered login) and ``out/rejects``."""
    answered = A.logins(read_table(spark, folder, "requests"), read_table(spark, folder, "accounts"))
    answered.answers.select("envelope").write.mode("errorifexists").text(f"{out}/envelopes")
    write_quarantine(answered.rejects, f"{out}/rejects")


def registrations(spark: SparkSession, folder: str, out: str) -> None:
    """``out/accounts`` (old plus new accounts), ``out/envelopes`` as JSON lines and ``out/rejects``."""
    reg = A.registrations(read_table(spark, folder, "requests"), read_table(spark, folder, "accounts"))
    write_snapshot(reg.accounts, f"{out}/accounts")
    A.answer_envelopes(reg.answers).select("envelope").write.mode("errorifexists").text(f"{out}/envelopes")
    write_quarantine(reg.rejects, f"{out}/rejects")


def request_service(spark: SparkSession, folder: str, out: str) -> None:
    """``out/answers`` (with envelopes), ``out/accounts`` (next accounts table) and ``out/rejects``."""
    served = A.request_service(read_table(spark, folder, "requests"), read_table(spark, folder, "accounts"))
    write_snapshot(A.answer_envelopes(served.answers), f"{out}/answers")
    write_snapshot(served.accounts, f"{out}/accounts")
    write_quarantine(served.rejects, f"{out}/rejects")


def name_checks(spark: SparkSession, folder: str, out: str) -> None:
    """``out/answers`` and ``out/rejects`` (name checks without a name)."""
    checked = A.name_checks(read_table(spark, folder, "requests"), read_table(spark, folder, "accounts"))
    write_snapshot(checked.answers, f"{out}/answers")
    write_quarantine(checked.rejects, f"{out}/rejects")


def merge_shared_logins(spark: SparkSession, folder: str, out: str) -> None:
    """``out/accounts`` (kept accounts), ``out/schedules`` (with their new owners) and ``out/replaced`` (uid, kept_uid)."""
    merged = A.merge_logins(read_table(spark, folder, "accounts"), read_table(spark, folder, "schedules"))
    write_snapshot(merged.accounts, f"{out}/accounts")
    write_snapshot(merged.items, f"{out}/schedules")
    write_snapshot(merged.replaced, f"{out}/replaced")
