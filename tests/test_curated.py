"""The curated claims table, the warehouse tables loaded from it, and answers to validation requests."""

from __future__ import annotations

import glob
import re
import tempfile

from claimflow.operators.clean import clean_lines
from claimflow.plans import  validation, warehouse
from claimflow.plans.monitoring import validation_vs_load_outcomes
from claimflow.session import setting
from tests.test_claim_rules import raw_rows


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def _bucket_files(store: str) -> dict[str, list[str]]:
    return {folder: sorted(glob.glob(f"{folder}/*.parquet")) for folder in glob.glob(f"{store}/claims/bucket=*")}


def _shuffles(frame, capsys) -> int:
    """Exchanges that deal claims out."""
    capsys.readouterr()
    frame.explain()
    return len(re.findall(r"Exchange (?:hash|rebalance)partitioning\((?:bucket|claim_id)", capsys.readouterr().out))


def test_facts_are_not_shuffled_for_large_dimensions(spark, capsys):
    claims = clean_lines(raw_rows(spark, [{"source_file": "claims/a.csv", "line_no": n, "claim_id": f"CLM{n:08}", "patient_id": f"PAT{n:07}"} for n in range(20)]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if no dimension could be broadcast
        facts = warehouse.facts_of(claims, tempfile.mkdtemp(prefix="warehouse-"))
        capsys.readouterr()
        facts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert facts.select("patient_key").distinct().count() == 20
