"""A review sentiment classifier learned from star ratings.

A Spark ML model: terms as the recommender tokenises them, hashed term
frequencies and logistic regression.  Training, scoring and
evaluation all run distributed; the fitted model is a few hundred
thousand coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import TERM_PATTERN, is_blank
from ..operators.dedup import dedup_reviews
from ..sources.tables import Tables

# Hashed feature space and regularisation of the logistic regression.
NUM_FEATURES = 1 << 18
REG_PARAM = 0.05
MAX_ITER = 50

# Reviews whose id leaves this remainder modulo 5 are held out for evaluation.
HOLDOUT_MOD = 5


def _model() -> Pipeline:
    """Hashed term frequencies, then L2-regularised logistic regression.

    The regression standardises every feature, so IDF weighting would not
    change the fitted model and is left out.
    """
    tok = RegexTokenizer(inputCol="content", outputCol="tokens", pattern=TERM_PATTERN, gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=REG_PARAM, maxIter=MAX_ITER)
    return Pipeline(stages=[tok, tf, lr])


def labelled_reviews(t: Tables) -> DataFrame:
    """Distinct reviews with text, with ``label`` (1 positive, 0 negative, NULL unlabelled) and ``holdout``."""
    r = dedup_reviews(t.reviews.select("review_id", "rating", "content")).where(~is_blank("content"))
    valid = F.col("rating").between(1.0, 5.0)
    return r.select(
        "review_id",
        "content",
        F.when(valid, F.when(F.col("rating") >= 4.0, 1.0).otherwise(0.0)).alias("label"),
        (F.pmod(F.col("review_id"), F.lit(HOLDOUT_MOD)) == 0).alias("holdout"),
    )


def fit_and_score(t: Tables) -> DataFrame:
    """Scores of every review with text, with its label and hold-out flag."""
    data = labelled_reviews(t)
    train = data.where(F.col("label").isNotNull() & ~F.col("holdout"))
    model = _model().fit(train)
    scored = model.transform(data)
    return scored.select(
        "review_id",
        "label",
        "holdout",
        vector_to_array("probability")[1].alias("p_positive"),
    )


def review_sentiment_classifier(t: Tables) -> DataFrame:
    s = fit_and_score(t)
    return s.select("review_id", "p_positive", (F.col("p_positive") >= 0.5).alias("predicted"))


def holdout_accuracy(scored: DataFrame) -> DataFrame:
    """One row: accuracy on held-out labelled reviews and the share of the larger class."""
    h = scored.where(F.col("holdout") & F.col("label").isNotNull())
    pred = (F.col("p_positive") >= 0.5).cast("double")
    return h.agg(
        F.avg((pred == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), F.lit(1.0) - F.avg("label")).alias("majority_share"),
        F.count(F.lit(1)).alias("n"),
    )
