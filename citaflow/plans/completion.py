"""Models of which requests get completed: fit, compare on later months, store and load.

A model is a logistic regression over service, days until the appointment, its hour
and weekday, and how often the account completed earlier requests.  Only requests
closed before a cutoff take part in learning.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.session import checkpoint


class Setting(NamedTuple):
    """What can be chosen about a model."""

    #: Requests that an account's own completed share is mixed with before it counts fully.
    account_prior: float = 4.0
    #: Penalty on large weights.
    penalty: float = 1e-4
    #: Whether hour and weekday of the appointment count.
    times: bool = True

    def __str__(self) -> str:
        return f"account prior {self.account_prior:g}, penalty {self.penalty:g}, {'with' if self.times else 'without'} appointment times"


SETTINGS = (Setting(), Setting(account_prior=16.0), Setting(penalty=1e-2), Setting(account_prior=1.0, times=False))


class CompletionModel(NamedTuple):
    """A fitted model; without a pipeline every chance is ``share``."""

    setting: Setting
    share: float
    accounts: DataFrame
    pipeline: PipelineModel | None

    def described(self, rows: DataFrame, own: Column | None = None) -> DataFrame:
        """Rows with what the model looks at; ``own`` is a request's outcome, which its account's share leaves out."""
        own, own_count = (F.lit(0.0), 0) if own is None else (own, 1)
        completed, closed = F.coalesce(F.col("completed") - own, F.lit(0.0)), F.coalesce(F.col("closed") - own_count, F.lit(0))
        wait = F.datediff("appointment_at", "requested_at")
        prior = self.setting.account_prior
        return rows.join(self.accounts, "account_id", "left").select(
            *rows.columns,
            F.col("service_id").cast("string").alias("service"),
            F.floor(F.log2(F.greatest(wait, F.lit(0)) + 1) * 2).cast("string").alias("wait_band"),
            F.coalesce(F.log1p(F.greatest(wait, F.lit(0)).cast("double")), F.lit(0.0)).alias("wait"),
            F.hour("appointment_at").cast("string").alias("hour"),
            F.dayofweek("appointment_at").cast("string").alias("weekday"),
            ((completed + prior * self.share) / (closed + prior) - self.share).alias("account_share"),
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """The requests with ``probability``, their chance of completion."""
        if self.pipeline is None:
            return requests.withColumn("probability", F.lit(self.share))
        scored = self.pipeline.transform(self.described(requests))
        return scored.select(*requests.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))

    def save(self, folder: str) -> None:
        """Store the model in a new folder."""
        self.accounts.write.parquet(f"{folder}/accounts")
        fitted = self.pipeline is not None
        self.accounts.sparkSession.createDataFrame([(*self.setting, self.share, fitted)], _STORED).write.parquet(f"{folder}/setting")
        if fitted:
            self.pipeline.write().save(f"{folder}/pipeline")


_STORED = "account_prior double, penalty double, times boolean, share double, fitted boolean"


def load_completion_model(spark: SparkSession, folder: str) -> CompletionModel:
    """A model as :meth:`CompletionModel.save` stored it."""
    *setting, share, fitted = spark.read.parquet(f"{folder}/setting").first()
    pipeline = PipelineModel.load(f"{folder}/pipeline") if fitted else None
    return CompletionModel(Setting(*setting), share, spark.read.parquet(f"{folder}/accounts"), pipeline)


def decided_before(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Requests closed before ``cutoff`` with a known outcome, as ``label``; each once."""
    known = (F.col("closed_at") < F.lit(cutoff).cast("timestamp_ntz")) & F.col("is_completed").isNotNull()
    return requests.dropDuplicates(["request_id"]).where(known).withColumn("label", (F.col("is_completed") == 1).cast("double"))


def fit_completion_model(past: DataFrame, setting: Setting = SETTINGS[0]) -> CompletionModel:
    """Learn from the requests of :func:`decided_before`.

    In training, an account's share leaves the request itself out.  Without requests
    every chance is 0.5, and with a single outcome it is that outcome.
    """
    seen = past.agg(F.count("*").alias("requests"), F.avg("label").alias("share")).first()
    accounts = past.where("account_id IS NOT NULL").groupBy("account_id").agg(
        F.sum("label").alias("completed"), F.count("*").alias("closed")
    )
    model = CompletionModel(setting, seen["share"] if seen["requests"] else 0.5, accounts, None)
    if not seen["requests"] or seen["share"] in (0.0, 1.0):
        return model
    inputs = ["service", "wait_band", "wait", *(["hour", "weekday"] if setting.times else []), "account_share"]
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=4096),
        LogisticRegression(maxIter=50, regParam=setting.penalty),
    ])
    return model._replace(pipeline=pipeline.fit(model.described(past, F.col("label"))))


class Trial(NamedTuple):
    """How one setting did."""

    setting: str
    trained: int
    tried: int
    error: float | None
    chosen: bool


def choose_completion_model(
    requests: DataFrame, cutoff: datetime, until: datetime, settings: tuple[Setting, ...] = SETTINGS
) -> tuple[CompletionModel, list[Trial]]:
    """Learn with each setting up to ``cutoff`` and try it on requests made and decided from then to ``until``.

    The error is the mean squared difference between chance and outcome.  Returns the
    model with the smallest one, the first of equal ones, and all trials.
    """
    past = checkpoint(decided_before(requests, cutoff))
    coming = checkpoint(decided_before(requests, until).where(F.col("requested_at") >= F.lit(cutoff).cast("timestamp_ntz")))
    trained, models, errors = past.count(), [], []
    for setting in settings:
        model = fit_completion_model(past, setting)
        outcome = model.predict(coming).agg(F.avg(F.pow(F.col("probability") - F.col("label"), 2)), F.count("*")).first()
        models.append(model)
        errors.append(outcome[0])
        tried = outcome[1]
    best = min(range(len(settings)), key=lambda place: (errors[place] is None, errors[place] or 0.0))
    return models[best], [Trial(str(setting), trained, tried, errors[place], place == best) for place, setting in enumerate(settings)]
