"""Observing programs: connected components of observers linked by shared observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from skyledger.functions.payload import with_fields
from skyledger.operators.components import connected_components
from skyledger.operators.joins import lookup_join
from skyledger.reports.events import OBSERVATION, OBSERVATION_FIELDS
from skyledger.runtime import checkpoint


def group_observers_into_programs(heartbeats: DataFrame) -> DataFrame:
    """Return each observer with their program and its size. A program is named after the observer who sorts first."""
    valid_df = with_fields(heartbeats, OBSERVATION_FIELDS).filter(
        (col("obsname") != "") & (col("observer") != "")
    )
    pairs = checkpoint(valid_df.select(*OBSERVATION).distinct())
    # Link each observation's observers to a single hub to connect them without generating all pairwise edges.
    hubs = pairs.groupBy("obsname").agg(F.min("observer").alias("hub"))
    edges = lookup_join(pairs, hubs, ["obsname"]).select("observer", "hub")
    components = connected_components(edges).toDF("observer", "program")

    observers = edges.groupBy("observer").agg(
        count_if(col("observer") == col("hub")).alias("names_led")
    )
    members = observers.join(components, "observer", "left").withColumn(
        "program", coalesce("program", "observer")
    )
    sizes = members.groupBy("program").agg(
        count("*").alias("n_observers"), F.sum("names_led").alias("n_obsnames")
    )
    return lookup_join(members, sizes, ["program"]).drop("names_led")
