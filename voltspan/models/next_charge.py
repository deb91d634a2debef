"""Predict whether a vehicle will charge before its next trip, using logistic regression on its usage history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from voltspan.functions.columns import clamp, derive
from voltspan.functions.scans import lead_value, running_count, running_sum
from voltspan.functions.times import HOUR_S, time_literal
from voltspan.models.features import time_of_day_features, with_features
from voltspan.operators.timeline import Timeline
from voltspan.workspace import stage

# Cold-start priors: treat a new vehicle as if it had made this many trips and then plugged in at this SOC.
_PRIOR_TRIPS = 4
_PRIOR_PLUG_SOC = 40

_FEATURES = (
    "soc",
    "greatest(40 - soc, 0)",
    "greatest(20 - soc, 0)",
    "usual_plug_soc",
    clamp("usual_plug_soc - soc", -15, 15),
    "ln(charges_per_trip)",
    clamp(f"length_s / {HOUR_S}", 0, 3),
    *time_of_day_features("end_ts", harmonics=2),
)


def trip_examples(sessions: Timeline) -> DataFrame:
    """Return the label and point-in-time usage features for each trip that has a subsequent session."""
    history = sessions.scan(
        charged_next=lead_value("session_type = 'charge'"),
        trips=running_count("session_type = 'discharge'"),
        charges=running_count("session_type = 'charge'"),
        plug_socs=running_sum(
            f"IF(session_type = 'charge', {clamp('start_soc', 0, 100)}, 0)"
        ),
    )
    return history.rows.where(
        "session_type = 'discharge' AND charged_next IS NOT NULL"
    ).selectExpr(
        "vehicle_id",
        "start_ts",
        "end_ts",
        "length_s",
        "charged_next",
        f"{clamp('end_soc', 0, 100)} AS soc",
        f"(plug_socs + {_PRIOR_PLUG_SOC}) / (charges + 1) AS usual_plug_soc",
        f"(charges + 1) / (trips + {_PRIOR_TRIPS}) AS charges_per_trip",
    )


def predict_next_charge(sessions: Timeline, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff`` and predict the ``probability`` that a charge follows each later trip."""
    examples = with_features(stage(trip_examples(sessions), "trip-examples"), _FEATURES)
    is_training = f"start_ts < {time_literal(cutoff)}"
    train_df = derive(examples.where(is_training), label="DOUBLE(charged_next)")
    if train_df.isEmpty():
        scored_df = derive(train_df, probability="DOUBLE(NULL)")
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(train_df)
        scored_df = model.transform(examples.where(f"NOT {is_training}"))
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.select("vehicle_id", "start_ts", "charged_next", "probability")
