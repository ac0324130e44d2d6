"""End-to-end tests for jobs and their output files against pandas reference results."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tablewright.errors import MissingColumnError
from tablewright.ml.selection import linear_models
from tablewright.plans.classification import prepare_classification
from tablewright.plans.exports import export_train_test
from tablewright.plans.regression_study import StudySettings, run_study
from tablewright.plans.statistics_report import report_statistics
from tablewright.queries import (
    encoding,
    evaluation,
    files,
    jobs,
    regression,
    sql,
    tables,
)
from tests import brute_force
from tests.comparing import assert_same_rows, assert_same_table, run_duckdb_sql


def read_csv_output(output, name):
    """Read a CSV output's part files with pandas, as an external consumer would."""
    part_files = Path(output.path(name)).glob("*.csv")
    frames = [
        pd.read_csv(path, keep_default_na=False, na_values=[""]) for path in part_files
    ]
    return pd.concat(
        [frame for frame in frames if len(frame)] or frames, ignore_index=True
    )


def get_cleaned_trimmed_rows(data_dir, table_name):
    return brute_force.trim_table(
        brute_force.clean_table(brute_force.read(data_dir, table_name))
    )


def test_statistics_report_writes_expected_tables(spark, odd_dir, output):
    jobs.statistics_report(spark, odd_dir, output.root)
    statements = {
        "z_scores": sql.get_query_sql("exam_zscores"),
        "z_outliers": sql.get_query_sql("zscore_outliers"),
        "iqr_outliers": sql.get_query_sql("iqr_outliers"),
        "histogram": sql.get_query_sql("score_histogram"),
        "box_plot": f"FROM ({sql.get_query_sql('boxplot_stats')}) WHERE column_name = 'exam_score'",
        "scatter": f"SELECT x, y, n_rows FROM ({sql.get_query_sql('scatter_points')}) WHERE plot < 'h'",
    }
    for name, statement in statements.items():
        assert_same_rows(
            read_csv_output(output, name), run_duckdb_sql(statement, odd_dir)[1]
        )


def test_regression_study(spark, medium_dir, output):
    scores = (
        jobs.regression_study(spark, medium_dir, output.root)
        .toPandas()
        .sort_values("model_no")
    )
    rows = brute_force.load_modelling_rows(medium_dir)
    residuals = read_csv_output(output, "residuals")
    is_test = rows.row_no.isin(residuals.row_no)
    train, test = rows[~is_test], rows[is_test]

    assert list(scores.model) == [
        *brute_force.LINEAR_MODELS,
        "tree",
        "forest",
        "boosting",
    ]
    assert (
        set(scores.n_test)
        == {len(test)}
        == {brute_force.split_counts(len(rows))["test"]}
    )
    for model, metrics in zip(
        brute_force.LINEAR_MODELS, scores.loc[:, "n_test":"mape"].to_numpy()
    ):
        expected = brute_force.regression_metrics(
            test.exam_score, brute_force.predictions(train, test, model)
        )
        assert list(metrics) == list(np.round(expected, 2))
    cv_scores = scores.set_index("model")[["kfold_r2", "repeated_r2"]]
    for model in brute_force.LINEAR_MODELS:
        in_sample_r2 = brute_force.r_squared(
            rows.exam_score, brute_force.predictions(rows, rows, model)
        )
        assert list(cv_scores.loc[model]) == pytest.approx([in_sample_r2] * 2, abs=0.02)
    for model, tolerance in (("tree", 0.25), ("forest", 0.05), ("boosting", 0.05)):
        assert (cv_scores.loc[model] >= cv_scores.loc["linear"] - tolerance).all()

    [best] = scores[scores.is_best].itertuples()
    assert best.model_no == scores.model_no[scores.r2 == scores.r2.max()].min()
    assert np.round(residuals.residual.abs().mean(), 2) == best.mae
    rescored_df = output.read_model("best_model").transform(spark.createDataFrame(test))
    assert_same_table(residuals, rescored_df.toPandas())
    assert_same_rows(read_csv_output(output, "baseline"), scores[["model", "mae"]][:1])

    curve = read_csv_output(output, "learning_curve").sort_values("size_no")
    _, sizes, linear_train_r2, linear_valid_r2 = zip(
        *brute_force.linear_learning_curve(rows)
    )
    assert tuple(curve.train_size) == sizes and (curve.train_r2 > linear_train_r2).all()
    assert curve.valid_r2.iloc[-1] > max(
        curve.valid_r2.iloc[0], linear_valid_r2[-1] - 0.05
    )
    _, correlations = run_duckdb_sql(sql.get_query_sql("corr_matrix"), medium_dir)
    assert_same_rows(read_csv_output(output, "correlations"), correlations)
    raw = brute_force.read(medium_dir, tables.STUDY)
    deduplicated = brute_force.distinct(raw).drop(columns="row_no")
    missing_counts = read_csv_output(output, "missing_values")[
        ["column_name", "n_missing"]
    ]
    assert_same_rows(missing_counts, deduplicated.isna().sum().items())
    points = deduplicated.value_counts(["study_hours", "exam_score"]).reset_index()
    assert_same_rows(read_csv_output(output, "scatter"), points)


def test_study_with_custom_models_drops_incomplete_and_duplicate_rows(
    spark, odd_dir, output
):
    raw_df = tables.load(spark, odd_dir, tables.STUDY)
    models = linear_models(tables.SCORE_PROBLEM)
    scores_df = run_study(raw_df, output, StudySettings(curve_model="linear"), models)
    [best] = scores_df.where("is_best").collect()
    rows = brute_force.load_modelling_rows(odd_dir)
    residuals = read_csv_output(output, "residuals")
    is_test = rows.row_no.isin(residuals.row_no)
    predicted = brute_force.predictions(rows[~is_test], rows[is_test], best.model)
    assert_same_table(residuals, rows[is_test].assign(prediction=predicted), 1e-7)
    assert_same_rows(
        read_csv_output(output, "learning_curve"),
        brute_force.linear_learning_curve(rows),
    )


def test_housing_preprocessing(spark, data_dir, output):
    result = jobs.preprocess_housing(spark, data_dir, output.root).toPandas()
    trimmed = get_cleaned_trimmed_rows(data_dir, tables.HOUSING)
    expected = brute_force.encode_and_scale(trimmed, trimmed.row_no.notna()).drop(
        columns="furnishingstatus"
    )
    divisor = (expected.area + 1).where(lambda x: abs(x) > 1e-12)
    assert_same_table(
        result, expected.assign(price_per_area=expected.price / divisor), 1e-7
    )
    assert Counter(result.split) == brute_force.split_counts(
        len(trimmed), with_valid=True
    )

    exported = read_csv_output(output, "cleaned_housing")
    dummies = exported.select_dtypes(bool)
    exported["dummies"] = ["|".join(dummies.columns[row]) for row in dummies.to_numpy()]
    assert_same_table(exported, result.dropna(axis="columns", how="all"))


@pytest.mark.parametrize(
    "query",
    [
        jobs.preprocess_housing,
        files.csv_scan_passengers,
        evaluation.compare_linear_models,
    ],
)
def test_finished_job_retains_only_staging_tables_used_by_result(
    spark, odd_dir, stage_tables, query
):
    input_files = set(query(spark, odd_dir).inputFiles())
    assert all(input_files.issuperset(table.inputFiles()) for table in stage_tables())


@pytest.fixture(scope="module")
def remarks_dir(medium_dir, tmp_path_factory):
    """Write housing data with 2,000 distinct synthetic strings in one column; return its directory."""
    housing = get_cleaned_trimmed_rows(medium_dir, tables.HOUSING)[:2_600]
    housing = housing.assign(
        furnishingstatus=[f"remark, no. {n % 2_000}" for n in range(len(housing))]
    )
    directory = tmp_path_factory.mktemp("remarks")
    housing.to_parquet(directory / f"{tables.HOUSING}.parquet", index=False)
    return str(directory)


def test_auto_encode_handles_high_cardinality_column(spark, remarks_dir, output):
    by_feature = encoding.auto_encode(spark, remarks_dir, output.root).groupBy(
        "feature"
    )
    totals = dict(
        by_feature.sum("encoded").where("feature LIKE 'furnishing%'").collect()
    )
    remarks = brute_force.read(remarks_dir, tables.HOUSING)[["furnishingstatus"]]
    assert totals == pd.get_dummies(remarks, drop_first=True).sum().to_dict()
    assert totals.keys() < set(output.read_table("encoded_housing").columns)


def test_high_cardinality_dummies_are_written_as_columns(spark, remarks_dir, output):
    jobs.preprocess_housing(spark, remarks_dir, output.root)
    remarks = get_cleaned_trimmed_rows(remarks_dir, tables.HOUSING)[
        ["furnishingstatus"]
    ]
    expected = pd.get_dummies(remarks, drop_first=True).sum()
    dummies = (
        read_csv_output(output, "cleaned_housing")
        .select_dtypes(bool)
        .filter(like="furnishing")
    )
    assert len(expected) > 1_500 and dummies.sum().equals(expected)


def test_price_regression_handles_high_cardinality_dummies(spark, remarks_dir):
    housing = brute_force.clean_table(brute_force.read(remarks_dir, tables.HOUSING))
    x = pd.get_dummies(housing.iloc[:, 2:], drop_first=True).astype(float)
    expected = zip(
        ["intercept", *x], brute_force.least_squares(x.to_numpy(), housing.price.values)
    )
    result = regression.housing_price_regression(spark, remarks_dir)
    actual = dict(result.select("term", "coefficient").collect())
    assert actual == pytest.approx(dict(expected), rel=1e-7, abs=0.01)


def test_selected_price_model_scores_raw_rows(spark, medium_dir, output):
    result = regression.select_price_model(spark, medium_dir, output.root).toPandas()
    labelled = brute_force.read(medium_dir, tables.HOUSING).dropna(subset="price")
    trimmed = brute_force.trim_table(brute_force.clean_table(labelled))
    assert_same_table(result, trimmed[["row_no", "price"]])
    assert Counter(result.split) == brute_force.split_counts(
        len(trimmed), with_valid=True
    )

    result = result.sort_values("row_no")
    is_train = (result.split == "train").to_numpy()
    dummies = pd.get_dummies(trimmed.iloc[:, 2:])
    x = dummies[
        pd.get_dummies(trimmed[is_train].iloc[:, 2:], drop_first=True).columns
    ].to_numpy(float)
    intercept, *slopes = brute_force.least_squares(
        x[is_train], trimmed.price[is_train].to_numpy()
    )
    assert list(result.linear_prediction) == pytest.approx(intercept + x @ slopes)

    tolerances = {"linear": 0, "tree": 0.6, "forest": 0.15, "boosting": 0.05}
    valid_r2, test_r2 = (
        {
            name: brute_force.r_squared(rows.price, rows[f"{name}_prediction"])
            for name in tolerances
        }
        for rows in (result[result.split == "valid"], result[result.split == "test"])
    )
    best = max(tolerances, key=lambda name: round(valid_r2[name], 2))
    assert all(
        test_r2[name] >= test_r2["linear"] - tolerance
        for name, tolerance in tolerances.items()
    )
    assert_same_rows(
        result[["best_model", "test_r2"]].drop_duplicates(), [(best, test_r2[best])]
    )
    assert_same_rows(
        read_csv_output(output, "validation")[["model", "r2"]], valid_r2.items()
    )

    raw_df = tables.load(spark, medium_dir, tables.HOUSING).drop("price")
    rescored = (
        output.read_model("model")
        .transform(raw_df)
        .toPandas()
        .set_index("row_no")
        .prediction
    )
    assert rescored.notna().all()
    assert list(rescored[result.row_no]) == pytest.approx(
        list(result[f"{best}_prediction"])
    )


def test_passenger_preprocessing(spark, data_dir, output):
    result = jobs.preprocess_passengers(spark, data_dir, output.root).toPandas()
    trimmed = get_cleaned_trimmed_rows(data_dir, tables.PASSENGERS)
    expected = brute_force.encode_and_scale(
        trimmed, trimmed.passenger_id.notna()
    ).dropna(axis="columns")
    assert_same_table(
        result, expected.assign(family_size=expected.eval("sibsp + parch + 1"))
    )
    assert Counter(result.split) == brute_force.split_counts(
        len(trimmed), with_valid=True
    )
    for _, rows in result.groupby("split"):
        assert (
            abs((rows.survived > 0).sum() - (result.survived > 0).mean() * len(rows))
            < 2
        )

    exported = read_csv_output(output, "cleaned_passengers")
    assert_same_table(
        exported.assign(dummies=exported.dummies.map(json.loads).map("|".join)), result
    )


def test_preprocess_split_first_fits_on_train_split_only(spark, data_dir, output):
    result = jobs.preprocess_split_first(spark, data_dir, output.root).toPandas()
    trimmed = get_cleaned_trimmed_rows(data_dir, tables.HOUSING)
    is_train = trimmed.row_no.isin(result.row_no[result.split == "train"])
    expected = brute_force.encode_and_scale(trimmed, is_train, spared="price")
    assert_same_table(result, expected.drop(columns="furnishingstatus"))
    assert Counter(result.split) == brute_force.split_counts(
        len(trimmed), with_valid=True
    )

    without_dummies = result.dropna(axis="columns", how="all").drop(columns="dummies")
    assert_same_table(read_csv_output(output, "cleaned_housing"), without_dummies)
    raw_df = tables.load(spark, data_dir, tables.HOUSING)
    transformed = output.read_model("model_housing").transform(raw_df).toPandas()
    assert len(transformed) == raw_df.count()
    assert_same_table(
        transformed[transformed.row_no.isin(trimmed.row_no)],
        without_dummies.drop(columns="split"),
    )


def test_preprocess_all_datasets_reports_counts_per_dataset(spark, odd_dir, output):
    expected = []
    sources = [
        ("passengers", tables.PASSENGERS, "survived"),
        ("housing", tables.HOUSING, "price"),
    ]
    for name, table_name, target in sources:
        raw = brute_force.read(odd_dir, table_name)
        deduplicated = brute_force.distinct(raw)
        cleaned = brute_force.clean_table(raw)
        trimmed = brute_force.trim_table(cleaned)
        cardinalities = trimmed[brute_force.text_column_names(trimmed)].nunique()
        split_sizes = brute_force.split_counts(len(trimmed), with_valid=True)
        counts = [
            len(raw),
            len(deduplicated),
            deduplicated.isna().sum().sum(),
            len(cleaned),
            len(trimmed),
        ]
        counts += [
            (cardinalities == 2).sum(),
            (cardinalities[cardinalities > 2] - 1).sum(),
        ]
        expected.append(
            (
                name,
                *counts,
                target,
                split_sizes["train"],
                split_sizes["valid"],
                split_sizes["test"],
            )
        )
    summary = jobs.preprocess_all_datasets(spark, odd_dir, output.root).collect()
    assert_same_rows(summary, expected)
    for row in summary:
        assert len(read_csv_output(output, f"cleaned_{row.dataset}")) == row.n_kept
        assert set(read_csv_output(output, f"quality_{row.dataset}").n_rows) == {
            row.n_raw
        }


def test_exported_features_and_targets_match_by_key(spark, data_dir, output):
    result = files.feature_target_export(spark, data_dir, output.root).toPandas()
    datasets = {
        "passengers": (
            brute_force.read(data_dir, tables.PASSENGERS).drop_duplicates(),
            "survived",
        ),
        "housing": (
            brute_force.read(data_dir, tables.HOUSING).dropna(subset="price"),
            "price",
        ),
    }
    for name, (source, target) in datasets.items():
        actual = result[result.dataset == name].drop(columns="dataset")
        missing_counts = (source.isna() | (source == "")).sum(axis="columns")
        expected = zip(
            source.iloc[:, 0], [target] * len(source), source[target], missing_counts
        )
        assert_same_rows(actual.drop(columns="split"), expected)
        assert Counter(actual.split) == brute_force.split_counts(len(source))
        assert list(read_csv_output(output, f"{name}/X_test")) == list(
            source.columns.drop(target)
        )


@pytest.mark.parametrize("job", [prepare_classification, report_statistics, run_study])
def test_job_raises_on_missing_column(spark, output, job):
    with pytest.raises(MissingColumnError):
        job(spark.range(3), output)


def test_export_raises_on_missing_target_column(spark, output):
    with pytest.raises(MissingColumnError, match="target"):
        export_train_test(spark.range(3), "numbers", output)
