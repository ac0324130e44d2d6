"""Brute-force pandas and NumPy reference implementations of the jobs and models."""

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd

from tablewright.queries.tables import SCORE, STUDY, STUDY_FEATURES

FEATURES = list(STUDY_FEATURES)
LINEAR_MODELS = ("linear", "polynomial", "ridge", "lasso", "elastic_net")


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def distinct(df: pd.DataFrame) -> pd.DataFrame:
    """Sort by key and deduplicate, ignoring ``row_no`` and keeping the first occurrence."""
    dedup_columns = [name for name in df if name != "row_no"]
    return (
        df.sort_values(df.columns[0])
        .drop_duplicates(dedup_columns)
        .reset_index(drop=True)
    )


def numeric_column_names(df: pd.DataFrame) -> list[str]:
    return [name for name in df.columns[1:] if df[name].dtype.kind in "if"]


def text_column_names(df: pd.DataFrame) -> list[str]:
    return [name for name in df if df[name].dtype == object]


def most_frequent(values: pd.Series) -> str:
    return min(values.value_counts().items(), key=lambda entry: (-entry[1], entry[0]))[
        0
    ]


def clean_table(raw_df: pd.DataFrame) -> pd.DataFrame:
    df = distinct(raw_df)
    medians = df[numeric_column_names(df)].median().to_dict()
    df = df.fillna(
        medians | {name: most_frequent(df[name]) for name in text_column_names(df)}
    )
    df[text_column_names(df)] = df[text_column_names(df)].map(
        lambda text: text.strip().lower()
    )
    return df[df[numeric_column_names(df)].min(axis=1) >= 0]


def trim_table(df: pd.DataFrame) -> pd.DataFrame:
    for name in numeric_column_names(df):
        q1, q3 = np.quantile(df[name], [0.25, 0.75])
        margin = 1.5 * (q3 - q1)
        df = df[df[name].between(q1 - margin, q3 + margin)]
    return df


def encode_and_scale(
    input_df: pd.DataFrame, fit_mask: pd.Series, spared: str | None = None
) -> pd.DataFrame:
    """Encode categorical columns, then apply standard, min-max and robust scaling in order."""
    df = input_df.round(2)
    dummies = pd.Series([[] for _ in df.index], df.index)
    for name in text_column_names(df):
        levels = sorted(set(df[name][fit_mask]))
        if len(levels) > 2:
            dummies += df[name].map(
                lambda v: [f"{name}_{v}"] if v in levels[1:] else []
            )
        codes = dict(zip(levels, (0.0, 1.0))) if len(levels) == 2 else {}
        df[name] = df[name].map(codes)

    features = [
        name
        for name in numeric_column_names(df)
        if name != spared and df[name].notna().any()
    ]
    for name in features:
        x = df[name].astype(float)
        x = (x - x[fit_mask].mean()) / (x[fit_mask].std(ddof=0) or 1)
        x = (x - x[fit_mask].min()) / (np.ptp(x[fit_mask]) or 1)
        q1, median, q3 = np.quantile(x[fit_mask], [0.25, 0.5, 0.75])
        x = (x - median) / (q3 - q1 or 1)
        df[name] = np.log1p(x.where(x > -1)) if x[fit_mask].min() >= 0 else x

    first_feature = df[features[0]]
    bin_edges = np.linspace(
        first_feature[fit_mask].min(), first_feature[fit_mask].max(), 4
    )[1:3]
    category = np.array(["Low", "Medium", "High"])[
        np.searchsorted(bin_edges, first_feature)
    ]
    return df.assign(dummies=dummies.map("|".join), category=category)


def split_counts(n: int, with_valid: bool = False) -> dict[str, int]:
    n_test = -(-n // 5)
    n_valid = -(-(n - n_test) // 4) if with_valid else 0
    sizes = {"test": n_test, "valid": n_valid, "train": n - n_test - n_valid}
    return {split: size for split, size in sizes.items() if size}


def load_modelling_rows(data_dir: str) -> pd.DataFrame:
    return distinct(read(data_dir, STUDY).dropna())


def terms(df: pd.DataFrame, model: str) -> np.ndarray:
    columns = list(df[FEATURES].to_numpy(float).T)
    if model == "polynomial":
        columns += [a * b for a, b in combinations_with_replacement(columns, 2)]
    return np.column_stack(columns)


def least_squares(
    x: np.ndarray, y: np.ndarray, l1: float = 0, l2: float = 0
) -> np.ndarray:
    """Return the intercept and slopes minimising ``RSS / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2``.

    With regularisation, solve for every coefficient sign pattern and select the lowest loss.
    """
    xc, yc = x - x.mean(axis=0), y - y.mean()

    def loss(w: np.ndarray) -> float:
        return ((yc - xc @ w) ** 2).sum() / 2 + l1 * abs(w).sum() + l2 * (w @ w) / 2

    def solve_for_signs(signs: np.ndarray) -> np.ndarray:
        w, active = np.zeros(len(signs)), signs != 0
        hessian = xc[:, active].T @ xc[:, active] + l2 * np.eye(active.sum())
        w[active] = np.linalg.solve(hessian, xc[:, active].T @ yc - l1 * signs[active])
        return w

    if l1 or l2:
        sign_patterns = map(np.array, product((-1, 0, 1), repeat=x.shape[1]))
        slopes = min(map(solve_for_signs, sign_patterns), key=loss)
    else:
        slopes = np.linalg.lstsq(xc, yc, rcond=1e-12)[0]
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])


def coefficients(df: pd.DataFrame, model: str) -> np.ndarray:
    n = len(df)
    penalties = {
        "ridge": (0, 1),
        "lasso": (0.1 * n, 0),
        "elastic_net": (0.05 * n, 0.05 * n),
    }
    return least_squares(
        terms(df, model), df[SCORE].to_numpy(float), *penalties.get(model, ())
    )


def predictions(
    train_df: pd.DataFrame, df: pd.DataFrame, model: str = "linear"
) -> np.ndarray:
    intercept, *slopes = coefficients(train_df, model)
    return intercept + terms(df, model) @ slopes


def r_squared(actual: pd.Series, predicted: np.ndarray) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def regression_metrics(actual: pd.Series, predicted: np.ndarray) -> tuple:
    errors = abs(actual - predicted)
    n = len(actual)
    r2 = r_squared(actual, predicted)
    mse = (errors**2).mean()
    mape = (errors / np.maximum(abs(actual), 2**-52)).mean()
    return (
        n,
        errors.mean(),
        mse,
        math.sqrt(mse),
        r2,
        1 - (1 - r2) * (n - 1) / (n - 4),
        mape,
    )


def contiguous_folds(df: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the (train, test) splits for five contiguous cross-validation folds."""
    return [
        (df.drop(fold), df.loc[fold]) for fold in np.array_split(df.index.to_numpy(), 5)
    ]


def linear_learning_curve(df: pd.DataFrame) -> list[tuple]:
    curve = []
    for step, per_mille in enumerate((100, 325, 550, 775, 1000), start=1):
        train_size = split_counts(len(df))["train"] * per_mille // 1000
        folds = [(train[:train_size], test) for train, test in contiguous_folds(df)]
        scores = [
            [
                r_squared(split[SCORE], predictions(train, split))
                for split in (train, test)
            ]
            for train, test in folds
        ]
        curve.append((step, train_size, *np.mean(scores, axis=0)))
    return curve
