"""Nightly price prediction from listing attributes with Spark ML.

A linear model on the log of price, fitted with Spark ML's distributed
solver: numeric attributes (size, stay limits, availability, review
activity, location) plus one-hot room type and district.  Only attributes a
host controls or that describe the place are used; nothing derived from the
price itself enters the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numeric listing attributes used as predictors.
NUMERIC_PREDICTORS = (
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "availability_365",
    "number_of_reviews",
    "review_scores_rating",
    "latitude",
    "longitude",
)
#: Categorical listing attributes used as predictors (one-hot encoded).
CATEGORICAL_PREDICTORS = ("room_type", "neighbourhood_group_cleansed", "property_type")


def _prepared(df: DataFrame) -> DataFrame:
    nums = [c for c in NUMERIC_PREDICTORS if c in df.columns]
    cats = [c for c in CATEGORICAL_PREDICTORS if c in df.columns]
    return df.withColumns(
        {
            **{f"_num_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in nums},
            **{f"_cat_{c}": F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in cats},
        }
    )


def fit_price_model(df: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the price model on rows with a positive price."""
    data = _prepared(df.filter(F.col("price") > 0)).withColumn("_label", F.log1p("price"))
    nums = [c for c in data.columns if c.startswith("_num_")]
    cats = [c for c in data.columns if c.startswith("_cat_")]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=nums + [f"{c}_vec" for c in cats], outputCol="_features", handleInvalid="keep"),
        LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_log_prediction",
                         regParam=reg_param, elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(data)


def predict_price(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predicted nightly price for every row: ``id, scrape_id, price, predicted_price``."""
    scored = model.transform(_prepared(df))
    return scored.select("id", "scrape_id", "price", F.expm1("_log_prediction").alias("predicted_price"))


def price_prediction(df: DataFrame) -> DataFrame:
    """Fit the model on all priced rows and predict a price for every row."""
    return predict_price(fit_price_model(df), df)
