"""The route network: how much each airport matters in it, and when each route was served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import operated
from tarmac.workspace import new_run_dir

#: Probability that a traveller takes a flight instead of going to any airport at all.
FLY = 0.85
#: The weights have settled when a round of steps changes none by more than this share of itself.
SETTLED = 1e-9
#: Steps in a round, after which the weights are stored.
STEPS = 5

PERIOD_KEYS = ["carrier", "origin", "destination"]


def _rows(names: list[str], *rows: tuple[Column, ...]) -> Column:
    """The rows as an array, from which ``inline`` makes rows of a table."""
    return F.array(*(F.struct(*(value.alias(name) for name, value in zip(names, row, strict=True))) for row in rows))


def _moves(routes: DataFrame, fly: float) -> DataFrame:
    """``place, next, share``: where a traveller goes from each place, and how often.

    Places are the airports, written ``=CODE``, and ``*``, the choice among all of
    them. Going to any airport leads over that one place, so it takes a row for each
    airport and not one for each pair.
    """
    place = lambda column: F.concat(F.lit("="), column)
    flown = F.sum("flights").over(Window.partitionBy("origin"))
    flights = routes.select(place("origin").alias("place"), place("dest").alias("next"), (fly * F.col("flights") / flown).alias("share"))
    ends = _rows(["airport", "leaves"], (F.col("origin"), F.lit(True)), (F.col("dest"), F.lit(False)))
    airports = routes.select(F.inline(ends)).groupBy("airport").agg(F.bool_or("leaves").alias("leaves"))
    count = airports.count()
    choose = F.when(F.col("leaves"), 1 - fly).otherwise(1.0)
    choices = _rows(
        ["place", "next", "share"],
        (place("airport"), F.lit("*"), choose),
        (F.lit("*"), place("airport"), F.lit(1 / max(1, count))),
    )
    return flights.unionByName(airports.select(F.inline(choices)))


def airport_importance(f: DataFrame, fly: float = FLY) -> DataFrame:
    """``airport, importance``: the share of moves of a traveller without end that lead to each airport.

    The traveller takes one of the operated flights that leave the present airport,
    each equally likely, with probability ``fly``, and otherwise goes to any airport,
    as also from one without departures. The importances add up to 1.

    Flights are first counted for each route, so the steps work on the network alone.
    """
    spark = f.sparkSession
    home = new_run_dir(spark, "airport-importance")
    f.where(operated()).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights")).write.parquet(f"{home}/routes")
    _moves(spark.read.parquet(f"{home}/routes"), fly).write.parquet(f"{home}/moves")
    moves = spark.read.parquet(f"{home}/moves")
    moves.select("place").distinct().withColumn("weight", F.lit(1.0)).write.parquet(f"{home}/weights-0")
    before, number, change = spark.read.parquet(f"{home}/weights-0"), 0, 1.0
    while change > SETTLED:
        weights, number = before, number + 1
        for _ in range(STEPS):
            reached = weights.join(moves, "place").groupBy(F.col("next").alias("place"))
            weights = reached.agg(F.sum(F.col("weight") * F.col("share")).alias("weight"))
        weights.write.parquet(f"{home}/weights-{number}")
        weights = spark.read.parquet(f"{home}/weights-{number}")
        both = weights.join(before.withColumnRenamed("weight", "before"), "place")
        change = both.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight"))).first()[0] or 0.0
        before = weights
    airports = before.where("place <> '*'")
    total = airports.agg(F.sum("weight")).first()[0]
    return airports.select(F.substr("place", F.lit(2)).alias("airport"), (F.col("weight") / F.lit(total).cast("double")).alias("importance"))


def timetable_periods(f: DataFrame) -> DataFrame:
    """Periods in which a carrier kept up a route: ``carrier, origin, destination, valid_from, valid_to, flights``.

    A period is a longest run of consecutive months with a flight in each, operated
    or not, and goes from the first flight to the last. Flights are counted for each
    month first, so runs are looked for among at most twelve rows a year.
    """
    keys = ["carrier", "origin", F.col("dest").alias("destination")]
    number = (F.year("flight_date") * 12 + F.month("flight_date")).alias("month")
    months = f.groupBy(*keys, number).agg(
        F.min("flight_date").alias("valid_from"), F.max("flight_date").alias("valid_to"), F.count(F.lit(1)).alias("flights")
    )
    # In a run, the month and its place in the order of months grow together.
    place = F.row_number().over(Window.partitionBy(*PERIOD_KEYS).orderBy("month"))
    runs = months.withColumn("run", F.col("month") - place).groupBy(*PERIOD_KEYS, "run")
    return runs.agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("flights").alias("flights")
    ).drop("run")


def carriers_on(periods: DataFrame, requests: DataFrame) -> DataFrame:
    """Carriers that served each requested route on a date, by the stored periods alone.

    ``requests`` has ``origin, destination, date``; returns these and ``carrier``, one
    row for each carrier whose period holds the date.
    """
    asked = requests.select("origin", "destination", "date").distinct()
    found = periods.join(asked, ["origin", "destination"]).where(F.col("date").between(F.col("valid_from"), F.col("valid_to")))
    return found.select("origin", "destination", "date", "carrier")
