"""The readmission model: calibrated, blind to later labels, and usable after it was saved."""

import datetime as dt
import random

from pyspark.ml import PipelineModel

from builders import star, write_star
from starmetrics.plans.readmission_risk import fit_readmission_risk, readmission_risk_scores, with_risk


def encounters(later_label=None):
    """Made-up encounters: 40 % of heart failures and 10 % of asthma cases come back."""
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        code, year = rng.choice(["I1", "J1"]), rng.choice([2023, 2024, 2025])
        back = int(rng.random() < (0.4 if code == "I1" else 0.1))
        rows.append({"primary_icd10_code": code, "admit_date": dt.date(year, 5, 1), "patient_age": rng.choice([None, 30, 70]),
                     "payer_type": rng.choice([None, "Medicare"]), "mortality_flag": int(i % 50 == 0),
                     "readmitted_30d": 0 if i % 50 == 0 else back if year < 2025 or later_label is None else later_label})
    return rows


def test_risks_are_calibrated_and_blind_to_later_labels(spark, tmp_path):
    risks = {}
    for label in (None, 1):
        folder = write_star(star(spark, encounters(label)), str(tmp_path / f"star{label}"))
        rows = readmission_risk_scores(spark, folder).collect()
        risks[label] = {r.encounter_id: round(r.risk, 9) for r in rows}
    assert risks[None] == risks[1] and len(rows) == 1200 - 24
    facts = {f"E{i:04d}": r for i, r in enumerate(encounters())}
    trained = [r for r in rows if r.part == "train"]
    assert {r.encounter_id for r in trained} == {i for i, f in facts.items() if f["admit_date"].year < 2025 and not f["mortality_flag"]}
    mean = sum(r.risk for r in trained) / len(trained)
    assert abs(mean - sum(facts[r.encounter_id]["readmitted_30d"] for r in trained) / len(trained)) < 1e-3
    by_code = {code: [r.risk for r in rows if facts[r.encounter_id]["primary_icd10_code"] == code] for code in ("I1", "J1")}
    assert min(by_code["I1"]) > max(by_code["J1"])


def test_a_saved_model_scores_new_encounters(spark, tmp_path):
    fit_readmission_risk(star(spark, encounters()).fact_encounters).write().save(str(tmp_path / "model"))
    new = star(spark, [{"primary_icd10_code": "unknown", "patient_age": None, "length_of_stay_days": 400}, {}]).fact_encounters
    scored = with_risk(new, PipelineModel.load(str(tmp_path / "model")))
    assert scored.columns == [*new.columns, "risk"] and all(0 <= r.risk <= 1 for r in scored.collect())


def test_without_past_readmissions_every_risk_is_their_share(spark, tmp_path):
    folder = write_star(star(spark, [{"readmitted_30d": 0}, {"admit_date": dt.date(2025, 3, 1), "readmitted_30d": 1}]),
                        str(tmp_path / "star"))
    assert {(r.part, r.risk) for r in readmission_risk_scores(spark, folder).collect()} == {("train", 0.0), ("test", 0.0)}
