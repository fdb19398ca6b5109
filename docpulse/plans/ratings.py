"""Ratings and the recommender over the activity topic.

Each query function takes ``(spark, root)``.  Training writes the model and its id
dictionaries to a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators import ratings as rt
from docpulse.operators import recommend as rec
from docpulse.plans.events import ACTIVITY_SQL, activities, interest_events
from docpulse.session import materialize, run_dir
from docpulse.vocabulary import COMMENTED, GRADED_WEIGHTS, LIKED, PREVIEWED, TRAINING_TYPES

# Month whose likes and comments train the recommender.
TRAINING_MONTH = "201602"

# User whose rating history is looked up.
HISTORY_USER = "svc.sync"

# Model RMSE that the baseline report compares against when none is given.
DEFAULT_TEST_RMSE = 1.0

_TRAINING = ", ".join(f"'{t}'" for t in TRAINING_TYPES)


def _ratings_sql(weights: str) -> str:
    return ACTIVITY_SQL + f""", ratings AS (
  SELECT year_month, activity_type, username, node_id, rating, max(ts) AS ts
  FROM (SELECT *, ({weights})::DOUBLE AS rating FROM activity)
  GROUP BY year_month, activity_type, username, node_id, rating
), selected AS (
  SELECT * FROM ratings WHERE year_month = '{TRAINING_MONTH}' AND activity_type IN ({_TRAINING})
), splits AS (
  SELECT *, CASE WHEN (epoch_us(ts) // 1000) % 10 <= 5 THEN 'train'
                 WHEN (epoch_us(ts) // 1000) % 10 <= 7 THEN 'validation' ELSE 'test' END AS split
  FROM selected
)
"""


_RATINGS_CTES = _ratings_sql(
    f"CASE WHEN activity_type IN ('{LIKED}', '{COMMENTED}') THEN 10.0 ELSE 0.0 END"
)

BUILD_RATINGS_SQL = _RATINGS_CTES + "SELECT * FROM ratings"

GRADED_RATINGS_SQL = _ratings_sql(
    f"CASE activity_type WHEN '{PREVIEWED}' THEN 1.0 WHEN '{LIKED}' THEN 5.0 "
    f"WHEN '{COMMENTED}' THEN 10.0 ELSE 0.0 END"
) + "SELECT * FROM ratings"

SELECT_RATINGS_SQL = _RATINGS_CTES + "SELECT * FROM selected"

USER_RATING_HISTORY_SQL = _RATINGS_CTES + f"SELECT * FROM ratings WHERE username = '{HISTORY_USER}'"

SPLIT_RATINGS_SQL = _RATINGS_CTES + "SELECT * FROM splits"

BASELINE_REPORT_SQL = _RATINGS_CTES + f""", base AS (
  SELECT (SELECT avg(rating) FROM splits WHERE split IN ('train', 'validation')) AS mean_rating,
         sqrt(avg(power(rating - (SELECT avg(rating) FROM splits
                                  WHERE split IN ('train', 'validation')), 2))) AS baseline_rmse
  FROM splits WHERE split = 'test'
)
SELECT mean_rating, baseline_rmse,
       CASE WHEN baseline_rmse <> 0 THEN (baseline_rmse - {DEFAULT_TEST_RMSE}) / baseline_rmse * 100 END
         AS improvement_pct
FROM base
"""


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Implicit ratings of the activity topic with the default weights."""
    return rt.build_ratings(activities(spark, root, rt.RATED_COLUMNS))


def training_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The training month's like and comment ratings."""
    return rt.select_ratings(ratings(spark, root), TRAINING_MONTH, TRAINING_TYPES)


def training_splits(spark: SparkSession, root: str) -> DataFrame:
    """Training ratings with their train, validation or test split."""
    return rt.split_ratings(training_ratings(spark, root))


# Query functions: (spark, root) -> DataFrame.

def build_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Implicit ratings per month, type, user and document."""
    return ratings(spark, root)


def graded_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with graded weights for previews, likes and comments."""
    return rt.build_ratings(activities(spark, root, rt.RATED_COLUMNS), GRADED_WEIGHTS)


def select_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One month's like and comment ratings, the training set."""
    return training_ratings(spark, root)


def user_rating_history(spark: SparkSession, root: str, username: str = HISTORY_USER) -> DataFrame:
    """All ratings of one user across months and types."""
    return rt.select_ratings(ratings(spark, root), types=None, username=username)


def encode_ids(spark: SparkSession, root: str) -> DataFrame:
    """Training ratings with dense 32-bit user and item codes; the dictionaries are saved."""
    path = f"{run_dir(spark, 'dictionaries')}/recommender"
    chosen = materialize(training_ratings(spark, root))
    _, users, items = rt.encode_ids(chosen)
    users.write.mode("overwrite").parquet(f"{path}/users")
    items.write.mode("overwrite").parquet(f"{path}/items")
    saved_users = spark.read.parquet(f"{path}/users")
    saved_items = spark.read.parquet(f"{path}/items")
    encoded, _, _ = rt.encode_ids(chosen, saved_users, saved_items)
    return encoded.select("username", "node_id", "activity_type", "rating", "user_code", "item_code")


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Training ratings split into train, validation and test by event time."""
    return training_splits(spark, root)


def train(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Encode, split and train over the grid; returns ``(grid report, encoded splits)``."""
    splits = materialize(training_splits(spark, root))
    encoded, users, items = rt.encode_ids(splits)
    encoded = materialize(encoded)
    report = rec.train_recommender(encoded, users, items, path)
    return report, encoded


def recommender_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Train ALS over the parameter grid, choose on validation and save the model."""
    report, _ = train(spark, root, f"{run_dir(spark, 'recommender')}/recommender")
    return report


def rmse_report(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of the chosen model."""
    path = f"{run_dir(spark, 'recommender')}/recommender"
    _, encoded = train(spark, root, path)
    model, _, _ = rec.load_recommender(spark, path)
    return rec.rmse_report(model, encoded)


def baseline_report(spark: SparkSession, root: str, test_rmse: float = DEFAULT_TEST_RMSE) -> DataFrame:
    """The mean-rating baseline against a model's test RMSE."""
    return rec.baseline_report(training_splits(spark, root), test_rmse)


def recommendation_serving_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five best-predicted unrated documents for every user with training ratings."""
    path = f"{run_dir(spark, 'recommender')}/recommender"
    _, rated = train(spark, root, path)
    model, users, items = rec.load_recommender(spark, path)
    return rec.recommend(model, users, items, rated, rated.select("username"), k)


def saved_model_serving_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer the month's active users from the model that an earlier training run saved."""
    path = f"{run_dir(spark, 'recommender')}/recommender"
    _, rated = train(spark, root, path)
    active = interest_events(spark, root, ["year_month", "username", "activity_type"]).where(F.col("year_month") == TRAINING_MONTH)
    requested = materialize(active.select("username").dropna().distinct())
    return rec.serve(spark, path, rated, requested)
