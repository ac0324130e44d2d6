"""Test that jobs support arbitrary column names and common types beyond the example schemas."""

import pytest

from tablewright.ml.selection import linear_models
from tablewright.ml.trees import DecisionTree
from tablewright.plans.deliveries import merge_delivery
from tablewright.plans.exports import export_train_test
from tablewright.plans.preprocessing import PreprocessSettings, preprocess
from tablewright.plans.regression_study import StudySettings, run_study
from tablewright.plans.statistics_report import ReportSettings, report_statistics

KEY = "home.id"
TARGET = "price ($)"
SIZE = "size in m."
RATE = "`rate`"
KIND = "kind, roughly"


@pytest.fixture(scope="module")
def homes(spark):
    """Return 60 synthetic homes whose price is a linear function of their size."""
    column_exprs = {
        KEY: "int(id)",
        TARGET: "CAST(1000 + 10 * (id % 17) AS DECIMAL(9, 2))",
        SIZE: "smallint(id % 17)",
        RATE: "float(if(id = 7, double('NaN'), id % 5))",
        KIND: "element_at(array('a.b', ' C`', 'd e'), int(id % 3) + 1)",
        "is new": "id % 2 = 0",
        "listed": "date'2025-01-01' + int(id)",
    }
    return (
        spark.range(60, numPartitions=2)
        .selectExpr(*column_exprs.values())
        .toDF(*column_exprs)
    )


def test_preprocessing(homes, output):
    settings = PreprocessSettings(targets=[TARGET], split_first=True)
    result_pdf = preprocess(homes, "homes", output, settings).rows.toPandas()
    assert len(result_pdf) == 60 and result_pdf.notna().all(axis=None)
    assert (result_pdf[f"{KIND}_c`"].sum(), result_pdf[f"{KIND}_d e"].sum()) == (20, 20)


def test_regression_study(homes, output):
    settings = StudySettings(
        [SIZE, RATE], TARGET, KEY, folds=2, repeats=1, curve_model="linear"
    )
    problem = settings.problem
    models = linear_models(problem) | {
        "tree": DecisionTree(**problem.params, maxDepth=2)
    }
    [best] = run_study(homes, output, settings, models).where("is_best").collect()
    assert (best.model, best.n_test, best.r2) == ("linear", 12, 1)


def test_statistics_report(homes, output):
    settings = ReportSettings(
        KEY, TARGET, {"corr_size": SIZE}, {"p_new": "`is new`"}, SIZE
    )
    [summary] = report_statistics(homes, output, settings).collect()
    assert (summary.mode_score, summary.corr_size, summary.p_new) == (
        1000,
        pytest.approx(1),
        0.5,
    )


def test_train_test_export_and_incremental_merge(homes, output):
    exported_pdf = export_train_test(
        homes, "homes", output, targets=[TARGET]
    ).toPandas()
    assert (len(exported_pdf), exported_pdf.n_missing_features.sum()) == (60, 1)
    assert (
        merge_delivery(homes.limit(40), homes, "stored", output).where("is_new").count()
        == 20
    )
