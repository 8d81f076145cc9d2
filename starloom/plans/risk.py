"""Early-dismissal risk: who among recent hires is likely to be fired within 60 days.

Training examples come from the archived snapshots: people hired since the
archive began, described as their first listing does, with the outcome of
their last listing at least 60 days after the hire. The label is the warehouse's bad-hire rule with a real
termination: fired (situation 4) with 0 to 59 days of retention. Features
are the descriptions of the hire (department, title, contract, shift,
marital status) plus age at hire and log salary. A logistic regression
(MLlib, trained on the cluster) scores the published employees hired in
the 60 days before ``as_of`` who are still employed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.convert import SENTINEL_DATE, parse_decimal_comma, parse_dmy_date, parse_emp_id, parse_smallint
from starloom.functions.measures import BAD_HIRE_DAYS, FIRED_SITUATION
from starloom.functions.text import member_key
from starloom.operators.sizing import bounded_broadcast
from starloom.plans.state import published_state
from starloom.sources.store import shared_folder
from starloom.sources.tables import read_table

AS_OF = dt.date(2022, 11, 18)
CATEGORICAL = ["department", "position", "contract_type", "shift", "marital_status"]
NUMERIC = ["age_at_hire", "log_salary"]


def _features(df: DataFrame) -> DataFrame:
    """Age at hire and log salary from typed columns; a missing value counts as 0."""
    age = F.floor(F.datediff("hire_date", "birth_date") / F.lit(365.25))
    return df.withColumn("age_at_hire", F.coalesce(age.cast("double"), F.lit(0.0))).withColumn(
        "log_salary", F.coalesce(F.log1p(F.greatest(F.col("salary"), F.lit(0.0))), F.lit(0.0))
    )


def training_examples(staged: DataFrame) -> DataFrame:
    """One labelled example per person hired since the archive began and listed 60 days later or more.

    Features come from the first listing, since later ones hold raises and
    new titles that no recent hire has; the label comes from the last one.
    """
    begin = staged.agg(F.min("snapshot_date")).first()[0]
    rows = staged.select(
        "snapshot_date",
        parse_emp_id("emp_id").alias("emp_id"),
        parse_dmy_date("hire_date").alias("hire_date"),
        parse_dmy_date("birth_date").alias("birth_date"),
        parse_dmy_date("termination_date").alias("termination_date"),
        parse_decimal_comma("salary").alias("salary"),
        parse_smallint("situation_id").alias("situation_id"),
        *[member_key(f"{c}_desc").alias(c) for c in CATEGORICAL],
    ).filter(F.col("emp_id").isNotNull() & (F.col("hire_date") >= F.lit(begin).cast("date")))
    settled = F.datediff("snapshot_date", "hire_date") >= BAD_HIRE_DAYS
    people = rows.groupBy("emp_id").agg(
        F.min(F.struct("snapshot_date", "hire_date", "birth_date", "salary", *CATEGORICAL)).alias("first"),
        F.max(F.when(settled, F.struct("snapshot_date", "hire_date", "termination_date", "situation_id"))).alias("last"),
    ).filter(F.col("last").isNotNull())
    label = (
        (F.col("last.situation_id") == FIRED_SITUATION)
        & (F.col("last.termination_date") != F.lit(SENTINEL_DATE))
        & F.datediff("last.termination_date", "last.hire_date").between(0, BAD_HIRE_DAYS - 1)
    )
    return _features(people.select("emp_id", "first.*", F.coalesce(label, F.lit(False)).cast("double").alias("label")))


def risk_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(maxIter=25, regParam=0.01, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit_risk_model(train: DataFrame) -> PipelineModel:
    """The pipeline fitted to ``train``, saved to the shared folder and read from there.

    A model fresh from fitting keeps its training summary and with it the
    session, which cannot always travel to the executors; a saved one doesn't.
    """
    folder = shared_folder(train.sparkSession, "risk-model")
    risk_pipeline().fit(train).save(folder)
    return PipelineModel.load(folder)


def _fill_categories(df: DataFrame) -> DataFrame:
    return df.fillna({c: "(none)" for c in CATEGORICAL})


def recent_hires(spark: SparkSession, base: str, as_of: dt.date) -> DataFrame:
    """Published employees hired in the window before ``as_of`` and still employed, each once."""
    state = published_state(spark, base)
    fact = state.fact.filter(
        (F.col("termination_date") == F.lit(SENTINEL_DATE))
        & (F.col("hire_date") > F.lit(as_of - dt.timedelta(days=BAD_HIRE_DAYS)))
        & (F.col("hire_date") <= F.lit(as_of))
    )
    members = bounded_broadcast(
        state.members.select("dimension", "member_id", member_key("member_desc").alias("key")),
        rows=state.member_count(),
    )
    out = fact
    for c in CATEGORICAL:
        m = members.filter(F.col("dimension") == c).select(F.col("member_id").alias(f"{c}_id"), F.col("key").alias(c))
        out = out.join(m, f"{c}_id", "left")
    once = out.groupBy("emp_id").agg(F.max(F.struct("hire_date", "birth_date", "salary", *CATEGORICAL)).alias("latest"))
    return _features(once.select("emp_id", "latest.*"))


def early_dismissal_risk_model(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Scores of recent hires: probability of being fired within 60 days."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    train = _fill_categories(training_examples(read_table(spark, base, "hr_staged_rows"))).persist()
    model = fit_risk_model(train)
    train.unpersist()
    scored = model.transform(_fill_categories(recent_hires(spark, base, as_of)))
    return scored.select(
        "emp_id",
        "hire_date",
        F.col("department").alias("department_key"),
        F.col("position").alias("position_key"),
        vector_to_array("probability")[1].alias("risk"),
    )
