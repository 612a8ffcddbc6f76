"""Headline sentiment classifier trained and applied with Spark MLlib.

The model is a pipeline of a regex tokenizer, hashed term frequencies, IDF
weights and a multinomial logistic regression: training is a distributed
aggregation over the rows, and scoring is a row-wise transform, so neither
gathers headlines anywhere.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VarianceThresholdSelector,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16


def prompt_parts(training: DataFrame) -> DataFrame:
    """Split 'Headline: {h}\\nSentiment: {s}' prompts into headline and label.

    The label is the text after the last 'Sentiment: '; the headline is what
    lies between the 'Headline: ' prefix and the newline before that label.
    """
    text = F.col("text")
    label = F.substring_index(text, "Sentiment: ", -1)
    prefix, sep = len("Headline: "), len("\nSentiment: ")
    head_len = F.greatest(F.length(text) - F.lit(prefix + sep) - F.length(label), F.lit(0))
    headline = F.substring(text, F.lit(prefix + 1), head_len)
    return training.select(headline.alias("headline"), label.alias("label"), "split")


def fit_classifier(train: DataFrame, max_iter: int = 50, reg: float = 0.0) -> PipelineModel:
    """Fit headline -> label on rows with columns ``headline`` and ``label``.

    Every step of the regression sends sums over all features to the driver.
    Features that are the same in every headline, mostly hash values of no
    word, can't change the model and are left out; a third level of summing
    keeps the number of parts small when there are many partitions.
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_idx",
                            stringOrderType="alphabetAsc")
    label_model = indexer.fit(train)
    words = Pipeline(stages=[
        label_model,
        RegexTokenizer(inputCol="headline", outputCol="tokens", pattern=r"[^\p{L}\p{Nd}']+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf"),
        VarianceThresholdSelector(featuresCol="tfidf", outputCol="features"),
    ]).fit(train).stages
    if not words[-1].selectedFeatures:  # equal headlines: the regression needs some feature
        words = words[:-1]
    regression = LogisticRegression(featuresCol=words[-1].getOutputCol(), labelCol="label_idx",
                                    family="multinomial", maxIter=max_iter, regParam=reg, aggregationDepth=3)
    fitted = regression.fit(PipelineModel(words).transform(train))
    return PipelineModel([*words, fitted, IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=label_model.labels)])


def classify(model: PipelineModel, rows: DataFrame, text: str = "headline") -> DataFrame:
    """Add ``sentiment`` (predicted label) and ``confidence`` (its probability)."""
    src = rows.withColumnRenamed(text, "headline") if text != "headline" else rows
    # The label indexer only matters for training; scoring rows carry no label.
    scored = PipelineModel(model.stages[1:]).transform(src)
    out = scored.withColumn("confidence", F.array_max(vector_to_array("probability")))
    out = out.withColumn("sentiment", F.col("predicted_label"))
    drop = ["tokens", "tf", "tfidf", "features", "rawPrediction", "probability", "prediction",
            "predicted_label"]
    out = out.drop(*drop)
    return out.withColumnRenamed("headline", text) if text != "headline" else out


def split_accuracy(model: PipelineModel, parts: DataFrame) -> DataFrame:
    """Rows and accuracy of the model's labels per split."""
    scored = classify(model, parts)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("sentiment") == F.col("label")).cast("double")).alias("accuracy"),
    )
