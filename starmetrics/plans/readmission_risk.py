"""Readmission risk: a logistic regression over all past encounters, kept for new ones.

Encounters enter the model by categories only (bands of age and stay among them). So one scan
counts equal encounters, and the fit's many passes run over these counts, whose number depends
on the categories and not on the number of encounters.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.session import default_database
from starmetrics.sources import catalog
from starmetrics.sources.tables import read_table

# Category of an encounter at discharge: SQL for its value.
CATEGORIES = {
    "diagnosis": "primary_icd10_code",
    "procedure": "primary_procedure_code",
    "encounter": "encounter_type",
    "visit": "visit_type_id",
    "payer": "coalesce(payer_type, 'unknown')",
    "age": "coalesce(string(least(patient_age div 10, 9)), 'unknown')",
    "stay": "string(case when length_of_stay_days < 4 then length_of_stay_days when length_of_stay_days < 7 then 4"
            " when length_of_stay_days < 14 then 7 else 14 end)",
    "complication": "string(complication_flag)",
}
_AS_CATEGORIES = ("SELECT *, " + ", ".join(f"{sql} AS risk_{name}" for name, sql in CATEGORIES.items())
                  + " FROM __THIS__")


def fit_readmission_risk(encounters: DataFrame) -> PipelineModel:
    """Fit to all rows of ``encounters`` whose patients survived, each weighing the same.

    The mean risk over these rows equals their share of readmissions.
    """
    to_categories = SQLTransformer(statement=_AS_CATEGORIES)
    names = [f"risk_{name}" for name in CATEGORIES]
    counted = (to_categories.transform(encounters.where("mortality_flag = 0"))
               .groupBy(*names, F.col("readmitted_30d").cast("double").alias("risk_label"))
               .agg(F.count(F.lit(1)).cast("double").alias("risk_weight")))
    steps = Pipeline(stages=[
        # Categories without training rows share one of their own.
        StringIndexer(inputCols=names, outputCols=[f"{n}_number" for n in names], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{n}_number" for n in names], outputCols=[f"{n}_vector" for n in names]),
        VectorAssembler(inputCols=[f"{n}_vector" for n in names], outputCol="risk_features"),
        LogisticRegression(featuresCol="risk_features", labelCol="risk_label", weightCol="risk_weight",
                           probabilityCol="risk_probability", rawPredictionCol="risk_raw",
                           predictionCol="risk_class", regParam=1e-5, maxIter=50)])
    counted.cache()
    try:
        return PipelineModel([to_categories, *steps.fit(counted).stages])
    finally:
        counted.unpersist()


def with_risk(encounters: DataFrame, model: PipelineModel) -> DataFrame:
    """``encounters`` with their ``risk`` of a readmission, from 0 to 1."""
    scored = model.transform(encounters).withColumn("risk", vector_to_array("risk_probability")[1])
    return scored.select(*encounters.columns, "risk")


def _in_training(split_date: str) -> Column:
    return F.col("admit_date") < F.lit(split_date).cast("date")


def readmission_risk_scores(spark: SparkSession, tables_dir: str, split_date: str = "2025-01-01",
                            database: str | None = None) -> DataFrame:
    """The readmission risk of every encounter that the patient survived, learned from those
    admitted before ``split_date``.

    The fitted model is saved beside the tables of ``database``, under ``readmission_model``, and
    the scores come from the saved copy. Without a readmission or without a plain discharge before
    that date, every risk is the share of readmissions there (0 if there are no encounters).
    """
    fact = read_table(spark, tables_dir, "fact_encounters")
    survived = fact.where("mortality_flag = 0")
    past = survived.where(_in_training(split_date))
    share = past.agg(F.avg("readmitted_30d")).first()[0] or 0.0
    part = F.when(_in_training(split_date), "train").otherwise("test").alias("part")
    if share in (0.0, 1.0):
        return survived.select("encounter_id", part, F.lit(share).alias("risk"))
    path = catalog.new_version_path(spark, database or default_database("readmission_risk", tables_dir), "readmission_model")
    fit_readmission_risk(past).write().save(path)
    return with_risk(survived, PipelineModel.load(path)).select("encounter_id", part, "risk")
