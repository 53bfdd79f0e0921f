"""Predict the probability of a return or cancellation from features known at the time of sale."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import DELIVERED, LOAD
from tillhouse.plans.staging import is_return
from tillhouse.plans.validation import is_initial
from tillhouse.runtime.scratch import Scratch

FEATURES = ["sales_channel", "payment_mode", "discount_band", "price_band"]
HASHED_FEATURES = 2**12
# L2 regularization strength, in training rows. It shrinks rare categories toward the average.
PRIOR_STRENGTH = 4.0


def score_daily_lines(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Train on the labeled lines of the initial extract and score those of the daily batches."""
    examples = scratch.save(build_labeled_examples(lines))
    scored = score(
        examples.filter(is_initial()), examples.filter(~is_initial()), scratch
    )
    return scored.select("sales_id", "label", "risk")


def build_labeled_examples(lines: DataFrame) -> DataFrame:
    """Build features for lines with a known outcome. `label` is 1 if returned or cancelled."""
    gross = F.col("gross_amount").cast("double")
    discount_rate = F.try_divide(F.col("discount_amount"), gross)
    unit_price = F.try_divide(gross, F.col("quantity"))
    return lines.filter(is_return() | (F.col("order_status") == DELIVERED)).select(
        "sales_id",
        LOAD,
        is_return().cast("int").alias("label"),
        "sales_channel",
        "payment_mode",
        F.when(discount_rate.between(0, 1), F.rint(discount_rate * 10)).alias(
            "discount_band"
        ),
        F.floor(F.log(unit_price)).alias("price_band"),
    )


def score(training: DataFrame, examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Fit a logistic regression on `training` and add the predicted `risk` to `examples`.

    All features are categorical, so the training data is aggregated to one weighted row per
    combination of features and label. The fit iterates over those rows instead of every sale.
    """
    weighted_rows = scratch.save(
        training.groupBy(*FEATURES, "label").agg(F.count("*").alias("weight"))
    )
    label_counts = dict(weighted_rows.groupBy("label").sum("weight").collect())
    num_rows = sum(label_counts.values())
    if len(label_counts) < 2:
        return examples.withColumn(
            "risk", F.lit((label_counts.get(1, 0) + 1) / (num_rows + 2))
        )

    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / num_rows,
        standardization=False,
        tol=1e-4,
    )
    scored = regression.fit(hasher.transform(weighted_rows)).transform(
        hasher.transform(examples)
    )
    return scored.select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )
