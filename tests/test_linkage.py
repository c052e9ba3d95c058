"""Claims submitted again under another id, among claims made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from claimflow.operators.linkage import linked_claims

SCHEMA = "claim_id string, patient_id string, provider_id string, service_date date, amount decimal(10,2), diagnosis_code string, procedure_code string, status string"


def claim(rng: random.Random, number: int) -> list:
    """One in five claims is by the same patient, and one in three by the same provider."""
    patient = "PAT00000001" if number % 5 == 0 else f"PAT{rng.randrange(10**7):08}"
    provider = "PRV000001" if number % 3 == 0 else f"PRV{rng.randrange(400):06}"
    day = dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(90))
    return [f"CLM{number:08}", patient, provider, day, Decimal(rng.randrange(2000, 90000)) / 100, f"E{rng.randrange(40)}.1", rng.choice([None, f"{rng.randrange(60):05}"]), "paid"]


def again(rng: random.Random, row: list) -> list:
    row = ["RS" + row[0], *row[1:]]
    for field in rng.sample(range(1, 7), rng.randint(1, 2)):
        digits = str((int(row[field][-1]) + rng.randint(1, 9)) % 10) if field < 3 else None
        row[field] = [None, None, None, row[3] + dt.timedelta(rng.randint(1, 7)), row[4] * Decimal("1.06").quantize(Decimal("0.01")), None, None][field] if field > 2 else row[field][:-1] + digits
    return row


def test_resubmissions_are_found(spark):
    rng = random.Random(5)
    claims = [claim(rng, n) for n in range(4000)]
    copies = [again(rng, row) for row in rng.sample(claims, 400)]
    found = {(row["claim_id"], row["linked_claim_id"]): row["match_probability"] for row in linked_claims(spark.createDataFrame(claims + copies, SCHEMA)).collect()}
    true = {(copy[0][2:], copy[0]) for copy in copies}
    assert len(true & set(found)) >= 0.9 * len(true) and len(true & set(found)) >= 0.9 * len(found)
    assert all(0.5 <= probability <= 1 for probability in found.values())


def test_equal_and_odd_claims(spark):
    same = ["PAT1", "PRV1", dt.date(2024, 1, 1), Decimal("5.00"), "E11.1", None, "paid"]
    rows = [[name, *same] for name in "dbca"] + [["e", *[None] * 7], ["f", "PAT9", *[None] * 6]]
    found = {tuple(row)[:2] for row in linked_claims(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {pair for pair in found if not set(pair) & {"e", "f"}} == {("a", "b"), ("a", "c"), ("a", "d")}
    assert linked_claims(spark.createDataFrame([], SCHEMA)).count() == 0
