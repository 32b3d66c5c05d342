"""Cancellation propensity of open bookings.

Bookings whose current status is final teach the model: Cancelled-category
statuses (CANCELLED, NO_SHOW, REFUNDED) are positives, stays that happened
(COMPLETED, CHECKED_OUT) negatives. Open bookings (PENDING, CONFIRMED,
CHECKED_IN) are scored. Features come from the booking and from the listing
version in effect when it was made; training is Spark ML's distributed
logistic regression, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow import functions as lf
from lodgeflow.functions.text import CANCELLED_STATUSES
from lodgeflow.plans.changelog import _versions_at, current_bookings, listing_history
from lodgeflow.session import new_workspace

OPEN_STATUSES = ("PENDING", "CONFIRMED", "CHECKED_IN")
STAYED_STATUSES = ("COMPLETED", "CHECKED_OUT")
NUMERIC = ["nights_booked", "amount", "per_night", "lead_days", "stay_month", "fees", "list_price", "accommodates"]


def booking_features(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Current bookings with their status class and model features."""
    b = current_bookings(spark, staging_dir)
    with_listing = _versions_at(
        b,
        listing_history(spark, staging_dir),
        "listing_id",
        "listing_id",
        F.col("created_at"),
        {"price_per_night": "list_price", "room_type": "room_type", "accommodates": "accommodates"},
    )
    status = lf.normalise_status("booking_status")
    label = F.when(status.isin(*CANCELLED_STATUSES), 1.0).when(status.isin(*STAYED_STATUSES), 0.0)
    return with_listing.select(
        "booking_id",
        status.alias("status"),
        label.alias("label"),
        status.isin(*OPEN_STATUSES).alias("is_open"),
        F.col("nights_booked").cast("double").alias("nights_booked"),
        F.col("booking_amount").cast("double").alias("amount"),
        (F.col("booking_amount") / F.when(F.col("nights_booked") > 0, F.col("nights_booked"))).cast("double").alias("per_night"),
        F.datediff("booking_date", F.to_date("created_at")).cast("double").alias("lead_days"),
        F.month("booking_date").cast("double").alias("stay_month"),
        (F.coalesce("cleaning_fee", F.lit(0)) + F.coalesce("service_fee", F.lit(0))).cast("double").alias("fees"),
        F.col("list_price").cast("double").alias("list_price"),
        F.col("accommodates").cast("double").alias("accommodates"),
        F.coalesce("room_type", F.lit("unknown")).alias("room_type"),
    )


def propensity_pipeline() -> Pipeline:
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    room = StringIndexer(inputCol="room_type", outputCol="room_idx", handleInvalid="keep")
    room_vec = OneHotEncoder(inputCols=["room_idx"], outputCols=["room_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC] + ["room_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[imputer, room, room_vec, assemble, model])


def booking_cancellation_propensity(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Open bookings with the model's probability that they end cancelled."""
    features = booking_features(spark, staging_dir)
    known = features.where(F.col("label").isNotNull())
    # The stored model carries no training summary, which would hold on to the session.
    path = new_workspace(spark, "cancellation-model")
    propensity_pipeline().fit(known).save(path)
    scored = PipelineModel.load(path).transform(features.where("is_open"))
    return scored.select(
        "booking_id",
        F.col("status").alias("current_status"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )
