"""Dispute risk model: predict which sales will result in a chargeback or dispute."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import is_in
from tillbook.functions.payments import (
    CHARGEBACK_STAGES,
    DISPUTE_STAGES,
    SALE_AUTHORISATION,
    SALE_EVENT,
)
from tillbook.functions.periods import Period, year_to_date
from tillbook.operators.columns import (
    create_literal_df,
    project,
    union_by_name,
    summarise,
)
from tillbook.operators.joins import skew_join, collapse_duplicates
from tillbook.sources.inputs import Inputs
from tillbook.storage.scratch import materialise, resolve_output_folder

# Use only features known at payment time. Dispute reason codes would cause target leakage.
FEATURES = {
    "amount_scale": "round(log2(1 + greatest(authamountgbp, 0)))",
    "trade": "trim(mcc)",
    "merchant_country": "upper(trim(country_code))",
    "rate_tier": "upper(trim(intchg_rate_tier))",
    "is_authenticated": "protocolversion IS NOT NULL",
    "has_email": "(cust_email != '') IS TRUE",
    "has_cashback": "(other_amount > 0) IS TRUE",
}

NUM_HASHED_FEATURES = 2**12
REG_PARAM = 0.002

# A pseudocount of 0.5 per class keeps the model defined when the training data is empty or has only one class.
PRIOR = ((0.0, 0.5), (1.0, 0.5))


def extract_sale_features(
    authorisations: DataFrame, merchants: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the ``passthrough_columns`` of each authorisation, followed by the model's features."""
    merchant_attributes = project(merchants, "merchant_id", "mcc", "country_code")
    return project(
        skew_join(authorisations, merchant_attributes, "merchant_id"),
        *passthrough_columns,
        **FEATURES,
    )


def with_dispute_label(authorisations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the sales booked in the ledger, with a ``contested`` label marking chargebacks and disputes."""
    case_opening_events = ledger.filter(
        is_in(
            "event_type_id",
            (CHARGEBACK_STAGES["chargeback"], DISPUTE_STAGES["dispute"]),
        )
    )
    cases = project(
        case_opening_events, transaction_id="txn_first_id", has_case="true"
    ).distinct()
    booked_sales = project(
        ledger.filter(f"event_type_id = {SALE_EVENT}"),
        "transaction_id",
        transactionid="external_ref",
    )
    labels = summarise(
        booked_sales.join(cases, "transaction_id", "left"),
        ["transactionid"],
        contested="bool_or(has_case IS NOT NULL)",
    )
    sales = authorisations.filter(
        f"transactiontype = {SALE_AUTHORISATION} AND starttime IS NOT NULL"
    )
    return skew_join(sales, labels, "transactionid", "inner")


def train_model(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the sale features, using ``contested`` as the label.

    Duplicate examples are collapsed into one weighted row, so the data scanned in each optimiser
    iteration is bounded by the number of distinct feature and label combinations.
    """
    weighted_examples = collapse_duplicates(
        project(training_df, *FEATURES, label="double(contested)"), "weight"
    )
    prior = create_literal_df(
        training_df.sparkSession, PRIOR, "label double, weight double"
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    classifier = LogisticRegression(weightCol="weight", regParam=REG_PARAM, tol=1e-4)
    return Pipeline(stages=[hasher, classifier]).fit(
        materialise(union_by_name([weighted_examples, prior]))
    )


def score(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Score each sale, replacing its feature columns with the predicted dispute probability, ``risk``."""
    passthrough_columns = [name for name in sales.columns if name not in FEATURES]
    return model.transform(sales).select(
        *passthrough_columns, vector_to_array("probability")[1].alias("risk")
    )


def dispute_risk_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on sales from previous years and score the current year's sales.

    The model is saved as ``dispute_risk_model`` in the output folder for use by ``score_new_sales``.
    """
    inputs = Inputs(spark, data_dir)
    labelled_sales = with_dispute_label(
        inputs.table("authorisations"), inputs.table("ledger_events")
    )
    sales = materialise(
        extract_sale_features(
            labelled_sales,
            inputs.table("merchants"),
            "principalid",
            "contested",
            "starttime",
        )
    )
    is_current_year = year_to_date(as_of).holds("starttime")
    model = train_model(sales.filter(f"NOT {is_current_year}"))
    model.write().overwrite().save(
        (resolve_output_folder(spark, output_dir, "models") / "dispute_risk_model").path
    )
    return score(model, sales.filter(is_current_year).drop("starttime"))


def score_new_sales(
    spark: SparkSession, data_dir: str, model_dir: str, since: date
) -> DataFrame:
    """Score sales from ``since`` onwards with a saved model, including those not yet booked in the ledger."""
    inputs = Inputs(spark, data_dir)
    is_new_sale = (
        f"transactiontype = {SALE_AUTHORISATION} AND {Period(since).holds('starttime')}"
    )
    sales = extract_sale_features(
        inputs.table("authorisations").filter(is_new_sale),
        inputs.table("merchants"),
        "principalid",
    )
    return score(PipelineModel.load(model_dir), sales)
