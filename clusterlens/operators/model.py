"""A learned model of deployment failure.

From past outcomes it estimates the chance that a deployment fails, from its stored size, its
actual number of member services, its environment, its author's seniority and its depth in
the version chain. Deployments with a settled outcome (failed or success, compared after
trimming and case folding) are labelled; running ones are only scored. Labelled rows are split
by a hash of their key, so the held-out set does not depend on partitioning, and the model is
a regularised logistic regression from Spark ML, trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlens.catalog import Catalog
from clusterlens.operators.lineage import deployment_history
from clusterlens.operators.reconcile import actual_service_counts

CATEGORICAL = ["environment", "seniority"]
NUMERIC = ["stored_services", "member_services", "chain_depth", "in_cycle"]


def failure_features(cat: Catalog, depths: DataFrame | None = None) -> DataFrame:
    """One row per deployment key with its features, label (1 failed, 0 success, NULL otherwise)
    and split ('train', 'test' or 'unlabelled')."""
    outcome = F.lower(F.trim(F.col("esito")))
    deps = cat["deployments"].dropDuplicates(["nome", "ambiente"])
    authors = cat["developers"].select(
        F.col("username").alias("username_developer"), F.lower(F.trim(F.col("anzianita"))).alias("seniority")
    ).dropDuplicates(["username_developer"])
    history = depths if depths is not None else deployment_history(cat)
    rows = (
        deps.join(authors, "username_developer", "left")
        .join(actual_service_counts(cat), ["nome", "ambiente"], "left")
        .join(history.select("nome", "ambiente", "depth"), ["nome", "ambiente"], "left")
    )
    label = F.when(outcome == "failed", 1.0).when(outcome == "success", 0.0)
    fold = F.pmod(F.xxhash64("nome", "ambiente"), 5)
    return rows.select(
        "nome",
        "ambiente",
        "esito",
        F.coalesce(F.col("ambiente"), F.lit("?")).alias("environment"),
        F.coalesce(F.col("seniority"), F.lit("?")).alias("seniority"),
        F.coalesce(F.col("num_servizi").cast("double"), F.lit(0.0)).alias("stored_services"),
        F.coalesce(F.col("actual").cast("double"), F.lit(0.0)).alias("member_services"),
        F.coalesce(F.col("depth").cast("double"), F.lit(0.0)).alias("chain_depth"),
        F.col("depth").isNull().cast("double").alias("in_cycle"),
        label.alias("label"),
        F.when(label.isNull(), "unlabelled").when(fold == 0, "test").otherwise("train").alias("split"),
    )


def failure_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_oh" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def deployment_failure_model(cat: Catalog, features: DataFrame | None = None) -> DataFrame:
    """Every deployment scored with its estimated failure probability.

    Columns: nome, ambiente, esito, split, label, failure_probability.
    """
    data = features if features is not None else failure_features(cat)
    data = data.cache()
    model = failure_pipeline().fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "nome",
        "ambiente",
        "esito",
        "split",
        "label",
        vector_to_array("probability")[1].alias("failure_probability"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out deployments."""
    test = scored.where(F.col("split") == "test").select(
        F.col("label"), F.col("failure_probability").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
