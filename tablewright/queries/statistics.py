"""Queries for descriptive statistics, correlations and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablewright.operators import charts, outliers, statistics
from tablewright.operators.columns import ROW_NO
from tablewright.operators.duplicates import deduplicate
from tablewright.operators.features import with_price_per_area
from tablewright.operators.quantiles import quartiles
from tablewright.operators.ranking import best_row
from tablewright.plans.statistics_report import EXAM_EVENTS
from tablewright.queries.tables import (
    EXAMS,
    HOUSING,
    HOUSING_NUMERIC_COLUMNS,
    PASSENGER_NUMERIC_COLUMNS,
    PASSENGERS,
    SCORE,
    STUDY,
    STUDY_FEATURES,
    load,
)
from tablewright.session import union_all


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric passenger column."""
    return statistics.describe(
        load(spark, data_dir, PASSENGERS), PASSENGER_NUMERIC_COLUMNS
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max and approximate quartiles per numeric passenger column in one scan."""
    passengers = load(spark, data_dir, PASSENGERS)
    return statistics.five_number_summary(
        passengers, PASSENGER_NUMERIC_COLUMNS, exact=False
    )


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact min, max and quartiles per numeric housing column, one row per percentile."""
    housing = load(spark, data_dir, HOUSING)
    return statistics.percentiles(
        housing, HOUSING_NUMERIC_COLUMNS, (0, 25, 50, 75, 100)
    )


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each feature in the exam table with the exam score."""
    pairs = [(feature, SCORE) for feature in STUDY_FEATURES]
    return statistics.correlations(load(spark, data_dir, EXAMS), pairs)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the study features over the deduplicated records."""
    records = deduplicate(load(spark, data_dir, STUDY))
    return statistics.correlation_matrix(records, STUDY_FEATURES)


def empirical_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of exam results with a pass, a top score, and long study hours."""
    events = {name: expr(condition) for name, condition in EXAM_EVENTS.items()}
    return statistics.probabilities(load(spark, data_dir, EXAMS), events)


def dearest_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home with the highest price per area, breaking ties by lowest row number."""
    housing = with_price_per_area(load(spark, data_dir, HOUSING))
    return best_row(housing, col("price_per_area"), ROW_NO)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of exam scores with ten equal-width bins."""
    return charts.histogram(load(spark, data_dir, EXAMS), SCORE)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, fences, whiskers and outlier counts for the exam features and score."""
    exams = load(spark, data_dir, EXAMS)
    return charts.box_plot_stats(exams, quartiles(exams, [*STUDY_FEATURES, SCORE]))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of exam score against assignment score and study hours."""
    exams = load(spark, data_dir, EXAMS)
    records = deduplicate(load(spark, data_dir, STUDY))
    plots = {
        "assignment": charts.scatter_points(exams, "assignment_score", SCORE),
        "hours": charts.scatter_points(records, "study_hours", SCORE),
    }
    return union_all(
        df.select(lit(plot).alias("plot"), "*") for plot, df in plots.items()
    )


def exam_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam score with its z-score."""
    return outliers.with_z_scores(
        load(spark, data_dir, EXAMS).select("student_id", SCORE), SCORE
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam results whose score is more than two standard deviations from the mean."""
    return outliers.z_outliers(load(spark, data_dir, EXAMS), SCORE)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam results whose score is outside the IQR fences."""
    return outliers.iqr_outliers(load(spark, data_dir, EXAMS), SCORE)


def outlier_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the z-score and IQR outlier rules on each numeric housing column."""
    return outliers.compare_outlier_rules(
        load(spark, data_dir, HOUSING), HOUSING_NUMERIC_COLUMNS
    )
