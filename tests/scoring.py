"""Holdout metrics for each model and its naive baseline, computed without Spark."""

from datetime import date

import numpy as np
import pandas as pd

from tests.compare import connect_duckdb


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the probability that a random positive row scores above a random negative one."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def churn_auc_scores(
    result: pd.DataFrame, folder: str, cutoff: date
) -> tuple[float, float]:
    """Return the ROC AUC of the churn risk and of a days-since-last-order baseline."""
    recency = connect_duckdb(folder).sql(f"""
        SELECT account_id, DATE '{cutoff}' - max(ordered_at)::DATE AS silence
        FROM order_headers
        WHERE account_id IS NOT NULL AND DATE '{cutoff}' - ordered_at::DATE BETWEEN 0 AND 364
        GROUP BY ALL""")
    joined = result.merge(recency.df(), how="outer", validate="1:1")
    assert joined.notna().all(axis=None)
    return roc_auc(joined.risk, joined.lapsed), roc_auc(joined.silence, joined.lapsed)


def value_forecast_errors(
    result: pd.DataFrame, folder: str, cutoff: date
) -> tuple[float, float]:
    """Return the mean absolute error of the forecast and of a previous-half-year baseline."""
    half_year_totals = connect_duckdb(folder).sql(f"""
        SELECT account_id,
               coalesce(sum(total) FILTER (ordered_at::DATE - DATE '{cutoff}' BETWEEN -183 AND 0),
                        0)::DOUBLE AS last_half,
               coalesce(sum(total) FILTER (ordered_at::DATE - DATE '{cutoff}' BETWEEN 1 AND 181),
                        0)::DOUBLE AS next_half
        FROM order_headers
        WHERE account_id IS NOT NULL
        GROUP BY ALL HAVING min(ordered_at)::DATE <= '{cutoff}'""")
    joined = result.merge(half_year_totals.df(), how="outer", validate="1:1")
    assert np.allclose(joined.actual, joined.next_half)
    return (joined.predicted - joined.actual).abs().mean(), (
        joined.last_half - joined.actual
    ).abs().mean()


def response_log_losses(result: pd.DataFrame, folder: str) -> tuple[float, float]:
    """Return the log loss of the predictions and of each channel's training response rate."""
    response_rates = connect_duckdb(folder).sql("""
        SELECT attempt_id,
               avg((outcome IN ('declined', 'callback', 'accepted'))::INT)
                   FILTER (started_at < '2025-04-01') OVER (PARTITION BY channel) AS share
        FROM (SELECT DISTINCT * FROM contact_attempts WHERE outcome IS NOT NULL)
        QUALIFY started_at >= '2025-04-01'""")
    joined = result.merge(response_rates.df(), how="outer", validate="1:1")
    assert joined.notna().all(axis=None)

    def log_loss(probabilities: pd.Series) -> float:
        return -np.log(probabilities.where(joined.reached, 1 - probabilities)).mean()

    return log_loss(joined.probability), log_loss(joined.share)


def observed_lifts(result: pd.DataFrame) -> tuple[float, float]:
    """Return the observed lift in the top and bottom halves of members by predicted uplift."""
    ranked = result.sort_values(["uplift", "account_id"], ascending=False)
    halves = ranked.iloc[: len(ranked) // 2], ranked.iloc[len(ranked) // 2 :]
    top_rates, bottom_rates = (half.groupby("holdout").bought.mean() for half in halves)
    return top_rates[False] - top_rates[True], bottom_rates[False] - bottom_rates[True]


def demand_forecast_errors(
    result: pd.DataFrame, folder: str, first_week: date
) -> tuple[float, float]:
    """Return the total absolute error of the forecast and of a trailing 13-week mean baseline."""
    baseline = connect_duckdb(folder).sql(f"""
        SELECT category, sum(quantity) / 13 AS level
        FROM (SELECT DISTINCT * FROM order_lines)
        JOIN order_headers USING (order_id) JOIN products USING (product_id)
        WHERE quantity > 0 AND DATE '{first_week}' - ordered_at::DATE BETWEEN 1 AND 91
        GROUP BY ALL""")
    joined = result.merge(baseline.df(), how="left").fillna({"level": 0})
    return (joined.forecast - joined.actual).abs().sum(), (
        joined.level - joined.actual
    ).abs().sum()


def recommendation_hits(result: pd.DataFrame, folder: str) -> tuple[int, int]:
    """Count accounts that later bought a recommendation: model versus popularity baseline."""
    connection = connect_duckdb(folder)
    connection.register("recommended", result)
    return connection.sql("""
        WITH bought AS (
            SELECT account_id, product_id, min(ordered_at)::DATE <= '2025-04-01' AS early
            FROM order_lines JOIN order_headers USING (order_id) JOIN products USING (product_id)
            WHERE account_id IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
            GROUP BY ALL
        ),
        known AS (SELECT * FROM bought WHERE early),
        novel AS (SELECT * FROM bought SEMI JOIN known USING (account_id) WHERE NOT early),
        ranking AS (
            SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
            FROM known GROUP BY product_id
        ),
        popular AS (
            SELECT account_id FROM novel JOIN ranking USING (product_id)
            WHERE place <= 10 + (
                SELECT count(*) FROM known JOIN ranking ahead USING (product_id)
                WHERE known.account_id = novel.account_id AND ahead.place < ranking.place
            )
        )
        SELECT count(DISTINCT account_id), (SELECT count(DISTINCT account_id) FROM popular)
        FROM novel JOIN recommended USING (account_id, product_id)""").fetchall()[0]


def lookalike_quality(result: pd.DataFrame, folder: str, sample_step: int = 1) -> float:
    """Verify the cosine similarities and return their sum as a fraction of the exact top-5 sum."""
    counts = connect_duckdb(folder).sql("""
        SELECT account_id, brand, count(*) AS lines
        FROM (SELECT DISTINCT * FROM order_lines)
        JOIN order_headers USING (order_id) JOIN products USING (product_id)
        WHERE account_id IS NOT NULL AND brand IS NOT NULL AND ordered_at::DATE <= '2025-06-30'
        GROUP BY ALL""")
    profiles = counts.df().pivot(index="account_id", columns="brand").fillna(0)
    vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    sample = vectors.iloc[::sample_step]
    pairs = result[result.account_id.isin(sample.index)]
    expected = (
        vectors.loc[pairs.account_id].to_numpy()
        * vectors.loc[pairs.neighbour_id].to_numpy()
    ).sum(1)
    assert len(result) == 5 * len(vectors)
    assert np.allclose(pairs.similarity, expected)
    top_similarities = np.sort(sample.to_numpy() @ vectors.to_numpy().T, axis=1)[
        :, -6:-1
    ]
    return pairs.similarity.sum() / top_similarities.sum()


def cluster_quality(result: pd.DataFrame) -> tuple[float, float, float]:
    """Return the nearest-centroid assignment rate, inertia, and best quintile-split inertia."""
    log_features = np.log1p(result[["recency_days", "orders", "booked"]].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    nearest_centroid_rate = (
        centroids.index[distances.argmin(axis=1)] == result.cluster
    ).mean()
    quintiles = [
        (points[name].rank(method="first") - 1) * 5 // len(points) for name in points
    ]
    return nearest_centroid_rate, inertia(result.cluster), min(map(inertia, quintiles))
