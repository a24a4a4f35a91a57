from collections import Counter
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.support import row_counts, write_input_tables, run_expected_sql, table
from tests.tangled import generate_random_tables
from tillbook.plans import risk


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_model_outperforms_amount_baseline_on_holdout_sales(
    spark, sample_data, tmp_path
):
    data = str(sample_data / "sf0.1")
    scores = risk.dispute_risk_scores(spark, data, output_dir=str(tmp_path)).toPandas()
    columns, rows = run_expected_sql("contested_sales", data)
    assert Counter(zip(scores.principalid, scores.contested)) == Counter(
        row[:2] for row in rows.elements()
    )
    sales = scores.merge(pd.DataFrame(list(rows), columns=columns))
    baseline_auc = roc_auc(sales.amount.astype(float), sales.contested)
    assert roc_auc(sales.risk, sales.contested) > baseline_auc + 0.05
    assert sales.risk.mean() == pytest.approx(sales.contested.mean(), rel=0.25)

    rescored = risk.score_new_sales(
        spark, data, str(tmp_path / "dispute_risk_model"), date(2024, 1, 1)
    ).toPandas()
    assert (
        dict(zip(scores.principalid, scores.risk)).items()
        <= dict(zip(rescored.principalid, rescored.risk)).items()
    )

    saved_model = PipelineModel.load(str(tmp_path / "dispute_risk_model"))
    missing_features_df = risk.extract_sale_features(
        table(spark, "authorisations", [{"principalid": 1}]),
        table(spark, "merchants", []),
    )
    assert 0 < risk.score(saved_model, missing_features_df).first().risk < 1


def test_current_year_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(subdir):
        return (
            risk.dispute_risk_scores(
                spark, write_input_tables(tmp_path / subdir, **tables)
            )
            .sort("principalid")
            .toPandas()
        )

    tables = generate_random_tables(seed=5)
    tables["authorisations"] += [
        {
            "principalid": 1000 + n,
            "transactionid": "NEW",
            "transactiontype": 1,
            "starttime": datetime(2024, 1, 1),
        }
        for n in range(50)
    ]
    tables["ledger_events"].append(
        {"transaction_id": 5000, "event_type_id": 0, "external_ref": "NEW"}
    )
    before = compute_scores("before")
    tables["ledger_events"].append(
        {"transaction_id": 5001, "event_type_id": 71, "txn_first_id": 5000}
    )
    after = compute_scores("after")
    assert after.contested.sum() == before.contested.sum() + 50
    assert list(after.risk) == pytest.approx(list(before.risk), abs=1e-9)


def test_sales_are_scored_without_training_data(spark, tmp_path):
    data = write_input_tables(
        tmp_path,
        authorisations=[
            {
                "principalid": 1,
                "transactionid": "T",
                "transactiontype": 1,
                "starttime": datetime(2024, 1, 1),
            }
        ],
        ledger_events=[{"transaction_id": 1, "event_type_id": 0, "external_ref": "T"}],
    )
    assert row_counts(risk.dispute_risk_scores(spark, data)) == {(1, False, 0.5): 1}
