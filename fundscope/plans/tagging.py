"""Tag suggestions for fundings without tags, learned from the texts of tagged ones."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import item_text
from ..functions.text import terms as term_array
from ..session import shared_dir
from ..sources.tables import Tables

# Hashed terms.  The model holds one number for each of them and each tag name.
NUM_FEATURES = 1 << 14

# Tagged fundings whose id leaves no remainder by this number are held out, to judge the suggestions by.
HOLDOUT_MOD = 5

SUGGESTIONS = 3


def tag_suggestions(t: Tables, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` likeliest tag names of every funding without a name, and of the held-out ones.

    Naive Bayes over the terms of name and description, with each name of a
    funding as one example.  It counts whole numbers, so reruns agree.  A funding
    without text gets the most frequent names.  Without any tagged funding to
    learn from there are no suggestions.
    """
    shared_dir(t.spark)
    names = t.funding_tags.join(t.tags.where("tag_name is not null"), "tag_id").select("funding_id", "tag_name").distinct()
    texts = t.fundings.select("funding_id", term_array(item_text("funding_name", "funding_desc")).alias("terms"))
    texts = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True).transform(texts)
    names = names.join(t.fundings.select("funding_id"), "funding_id", "left_semi").checkpoint()
    held_out = F.pmod("funding_id", F.lit(HOLDOUT_MOD)) == 0
    learned = names.where(~held_out)
    # The tag names are a fixed vocabulary of a few hundred.
    labels = [r.tag_name for r in learned.select("tag_name").distinct().orderBy("tag_name").collect()]
    schema = "funding_id long, rank int, tag_name string, held_out boolean"
    if not labels:
        return t.spark.createDataFrame([], schema)
    numbered = t.spark.createDataFrame(list(enumerate(map(str, labels))), "label int, tag_name string")
    examples = learned.join(F.broadcast(numbered), "tag_name").join(texts, "funding_id").select("features", F.col("label").cast("double"))
    model = NaiveBayes(featuresCol="features", labelCol="label").fit(examples)

    tagged = names.select("funding_id").distinct().withColumn("tagged", F.lit(True))
    asking = texts.join(tagged, "funding_id", "left").where(F.col("tagged").isNull() | held_out)
    likelihood = vector_to_array("rawPrediction")
    # Likeliest first; names in code-point order decide between equal ones.
    ranked = F.array_sort(F.transform(likelihood, lambda x, i: F.struct((-x).alias("unlikely"), i.alias("label"))))
    best = model.transform(asking).select(
        "funding_id", F.col("tagged").isNotNull().alias("held_out"), F.posexplode(F.slice(ranked, 1, k)).alias("place", "best")
    )
    known = F.array(*map(F.lit, labels))
    return best.select("funding_id", (F.col("place") + 1).cast("int").alias("rank"), known[F.col("best.label")].alias("tag_name"), "held_out")
