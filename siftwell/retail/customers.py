"""Customer analytics: cohort retention, segmentation and repurchase prediction."""

from datetime import date, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.text import empty_to_null
from siftwell.functions.times import parse_month_first, utc_day
from siftwell.operators.aggregates import count_by
from siftwell.operators.projection import evaluate_once
from siftwell.sources.scratch import materialize, materialize_measured

SEGMENT_FEATURES = ("recency_days", "purchase_days", "products")
REPURCHASE_FEATURES = (
    "recency_days",
    "purchase_days",
    "recent_purchase_days",
    "tenure_days",
)
# The label windows of the training snapshots end this many days before the cutoff.
TRAINING_LEAD_DAYS = (0, 30, 60, 90)


def extract_purchases(raw: DataFrame) -> DataFrame:
    """Return the customer, product and `day` of each purchase with a known customer and date."""
    purchases = raw.filter(F.col("customerid").isNotNull() & (F.col("quantity") > 0))
    day = utc_day(parse_month_first(F.col("invoicedate")))
    return purchases.select("customerid", "stockcode", evaluate_once(day=day)).dropna(
        subset="day"
    )


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active = purchases.select(
        "customerid", F.trunc("day", "month").alias("month")
    ).distinct()
    cohorts = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # The entire cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        count_by(cohorts, ["cohort_month", months_since], "customers")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
    )


def segment_customers(
    purchases: DataFrame, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers by recency, purchase frequency and number of distinct products.

    K-means runs on the log-transformed, standardized features. Customers with identical features
    form one weighted point, so training cost grows far more slowly than the customer count.
    """
    activity, metrics = materialize_measured(
        purchases.groupBy("customerid").agg(
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("purchase_days"),
            F.count_distinct(empty_to_null(F.col("stockcode"))).alias("products"),
        ),
        last_day=F.max(F.unix_date("last_day")),
    )
    recency = F.lit(metrics["last_day"]).cast("int") - F.unix_date("last_day")
    customers = activity.withColumn("recency_days", recency).select(
        "customerid", *SEGMENT_FEATURES
    )
    if metrics["last_day"] is None:
        return customers.withColumn("segment", F.lit(0))

    feature_vector = _build_standardized_vector(
        customers, [F.log1p(name) for name in SEGMENT_FEATURES]
    )
    points = count_by(customers, SEGMENT_FEATURES, "customers").sortWithinPartitions(
        *SEGMENT_FEATURES
    )
    kmeans = KMeans(
        k=segments,
        weightCol="customers",
        predictionCol="segment",
        maxIter=100,
        tol=5e-3,
        seed=seed,
    )
    model = kmeans.fit(materialize(points).withColumn("features", feature_vector))
    return model.transform(customers.withColumn("features", feature_vector)).drop(
        "features"
    )


def _build_standardized_vector(df: DataFrame, features: list[Column]) -> Column:
    """Build a vector of feature z-scores over `df`. Constant features are set to 0."""
    stats = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    )
    return array_to_vector(F.array(*scaled))


def predict_repurchase(
    purchases: DataFrame, cutoff: date, horizon_days: int = 61
) -> DataFrame:
    """Predict the `probability` that each customer seen before `cutoff` buys within the horizon.

    Trains a logistic regression on historical snapshots whose labels are known by `cutoff`.
    Later purchases are only used to populate `bought_again` for evaluation.
    """
    customer_days = materialize(purchases.select("customerid", "day").distinct())
    snapshot_dates = (
        cutoff - timedelta(days=horizon_days + lead) for lead in TRAINING_LEAD_DAYS
    )
    train_df = reduce(
        DataFrame.union,
        (
            _build_examples_as_of(customer_days, day, horizon_days)
            for day in snapshot_dates
        ),
    )
    log_odds = _fit_logistic_regression(
        count_by(train_df, [*REPURCHASE_FEATURES, "bought_again"], "customers")
    )
    return _build_examples_as_of(customer_days, cutoff, horizon_days).select(
        "customerid",
        "recency_days",
        "purchase_days",
        "bought_again",
        F.round(1 / (1 + F.exp(-log_odds)), 6).alias("probability"),
    )


def _build_examples_as_of(
    customer_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Compute each customer's features before `cutoff` and repurchase label for the horizon."""
    days_ago = F.datediff(F.lit(cutoff), "day")
    customers = customer_days.groupBy("customerid").agg(
        F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
        F.count_if(days_ago > 0).alias("purchase_days"),
        F.count_if(days_ago.between(1, horizon_days)).alias("recent_purchase_days"),
        F.max(days_ago).alias("tenure_days"),
        F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
    )
    return customers.filter(F.col("purchase_days") > 0)


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over the features."""
    features = [F.log1p(name) for name in REPURCHASE_FEATURES]
    examples, metrics = materialize_measured(
        examples.sortWithinPartitions(*examples.columns),
        differ=F.min("bought_again") != F.max("bought_again"),
        customers=F.sum("customers"),
        returned=F.sum(F.when(F.col("bought_again"), F.col("customers"))),
    )
    if not metrics["differ"]:
        # With fewer than two label classes, fall back to the observed odds with add-one smoothing.
        total = metrics["customers"] or 0
        positives = metrics["returned"] or 0
        return F.ln(F.lit((positives + 1) / (total - positives + 1)))
    train_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
        "customers",
    )
    model = LogisticRegression(weightCol="customers", regParam=0.01, maxIter=50).fit(
        train_df
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (w * x for w, x in zip(weights, features, strict=True)), F.lit(model.intercept)
    )
