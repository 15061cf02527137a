"""Market analysis over stored project snapshots: prices, competition, gaps in reporting, and revised figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import int_key_date, match_key
from ..plans.specs import DEFAULT_DEVELOPER, PRICE_MEASURE, SUPPLY_MEASURE
from .audit import per_sector

EARTH_RADIUS_KM = 6371.0


def quarter_number(date_col: str = "Date_Key") -> Column:
    """Calendar quarters counted through the years, so that neighbours differ by 1."""
    d = int_key_date(F.col(date_col))
    return F.year(d) * 4 + F.quarter(d) - 1


def year_and_quarter(number: str) -> list[Column]:
    return [F.floor(F.col(number) / 4).cast("int").alias("Year"),
            F.concat(F.lit("Q"), (F.col(number) % 4 + 1).cast("string")).alias("Quarter")]


def last_report_per_quarter(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``Project_Key, _quarter`` and ``columns`` of the project's last period in each quarter."""
    best = (snapshot.groupBy("Project_Key", quarter_number().alias("_quarter"))
            .agg(F.max_by(F.struct(*columns), "Date_Key").alias("_r")))
    return best.select("Project_Key", "_quarter", "_r.*")


def price_trend(snapshot: DataFrame) -> DataFrame:
    """Mean price per sector, city and quarter, and the change of those projects that had a price in the
    quarter before too, so that projects entering or leaving a market do not move it."""
    priced = snapshot.withColumn("_price", per_sector(F.col("Sector"), PRICE_MEASURE))
    prices = last_report_per_quarter(priced, ["Sector", "Project_City_Name", "_price"]).filter("_price IS NOT NULL")
    history = Window.partitionBy("Project_Key", "Sector").orderBy("_quarter")
    follows = F.lag("_quarter").over(history) == F.col("_quarter") - 1
    matched = prices.withColumn("_before", F.when(follows, F.lag("_price").over(history)))
    now = F.sum(F.when(F.col("_before").isNotNull(), F.col("_price")))
    then = F.sum("_before")
    return (matched.groupBy("Sector", "Project_City_Name", "_quarter")
            .agg(F.count(F.lit(1)).alias("n_projects"), F.avg("_price").alias("avg_price"),
                 F.count("_before").alias("n_matched"), F.when(then != 0, now / then).alias("like_for_like"))
            .select("Sector", "Project_City_Name", *year_and_quarter("_quarter"),
                    "n_projects", "avg_price", "n_matched", "like_for_like"))


def dropped_projects(snapshot: DataFrame) -> DataFrame:
    """Projects missing from a quarter that their market reported, though the quarter before had them."""
    reports = last_report_per_quarter(snapshot, ["Sector", "Project_City_Name", "Sub_Project_Name"])
    upcoming = F.lead("_quarter").over(Window.partitionBy("Project_Key").orderBy("_quarter"))
    gone = (reports.withColumn("_upcoming", upcoming).withColumn("_missed", F.col("_quarter") + 1)
            .filter("NOT _upcoming <=> _missed"))
    markets = reports.select(F.col("Sector").alias("_sector"), F.col("Project_City_Name").alias("_city"),
                             F.col("_quarter").alias("_reported")).distinct()
    same_market = ((F.col("Sector") == F.col("_sector")) & F.col("Project_City_Name").eqNullSafe(F.col("_city"))
                   & (F.col("_missed") == F.col("_reported")))
    return gone.join(markets, same_market, "left_semi").select(
        "Project_Key", "Sector", "Project_City_Name", "Sub_Project_Name", *year_and_quarter("_missed"))


def developer_share(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    """Number of projects, supply and share of the supply per developer of each sector, city and quarter.

    Developers are those registered with the project, whatever the case of their names.  Projects without a known one form a
    group of their own, so that the shares of a market add up to 1; without a supply figure they drop out.
    """
    supplied = snapshot.withColumn("supply", per_sector(F.col("Sector"), SUPPLY_MEASURE).cast("double"))
    reports = last_report_per_quarter(supplied, ["Sector", "Project_City_Name", "supply"]).filter("supply IS NOT NULL")
    name = match_key("Developer")
    developers = dim.select("Project_Key", F.when(~name.isin("", DEFAULT_DEVELOPER.lower()), name).alias("Developer"))
    market = ["Sector", "Project_City_Name", "_quarter"]
    held = (reports.join(developers, "Project_Key", "left").groupBy(*market, "Developer")
            .agg(F.count(F.lit(1)).alias("n_projects"), F.sum("supply").alias("supply")))
    whole = F.sum("supply").over(Window.partitionBy(*market))
    return held.withColumn("share", F.try_divide("supply", whole)).select(
        "Sector", "Project_City_Name", *year_and_quarter("_quarter"), "Developer", "n_projects", "supply", "share")


def measure_revisions(facts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Every measure that differs between one stored version of a file's project and period and the next
    version that has them, with both values."""
    keys = ["File_Name", "Project_Key", "Date_Key"]
    versions = (facts.groupBy(*keys, "Import_Date")
                .agg(F.max_by(F.struct(*measures), "Surrogate_ID").alias("_new")))
    older = F.lag("_new").over(Window.partitionBy(*keys).orderBy("Import_Date"))
    pairs = versions.withColumn("_old", older).filter("_old IS NOT NULL AND NOT _old <=> _new")
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_old.{m}").alias("old_value"),
                               F.col(f"_new.{m}").alias("new_value")) for m in measures])
    return (pairs.select(*keys, "Import_Date", F.inline(cells))
            .filter("NOT old_value <=> new_value"))


def _distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def located_projects(snapshot: DataFrame, dim: DataFrame) -> DataFrame:
    """Each project's latest sector and supply with its registered position; without a valid one it drops out."""
    latest = (snapshot.withColumn("supply", per_sector(F.col("Sector"), SUPPLY_MEASURE)).groupBy("Project_Key")
              .agg(F.max_by(F.struct("Sector", "supply"), "Date_Key").alias("_r")).select("Project_Key", "_r.*"))
    placed = dim.filter("Latitude BETWEEN -90 AND 90 AND Longtitude BETWEEN -180 AND 180")
    return latest.join(placed.select("Project_Key", "Latitude", "Longtitude"), "Project_Key")


def competing_supply(projects: DataFrame, radius_km: float) -> DataFrame:
    """Number and supply of the other projects of the same sector within ``radius_km`` (above 0) of each project.

    Projects at one position are added up first.  Positions then meet by cubes of space as wide as the
    radius: whatever is in reach lies in the same cube or one that touches it, at the poles and the date
    line too.
    """
    place = ["Sector", "Latitude", "Longtitude"]
    lat, lon = F.radians("Latitude"), F.radians("Longtitude")
    # Slightly wider than the radius, so that rounding cannot put a neighbour two cubes away.
    cube = lambda x: F.floor(x * (EARTH_RADIUS_KM / (radius_km * 1.001)))
    spots = (projects.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"), F.sum("supply").alias("_supply"))
             .withColumns({"_x": cube(F.cos(lat) * F.cos(lon)), "_y": cube(F.cos(lat) * F.sin(lon)), "_z": cube(F.sin(lat))}))
    reach = spots.select("Sector", F.col("Latitude").alias("_lat"), F.col("Longtitude").alias("_lon"), "_n", "_supply",
                         "_x", "_y", "_z")
    for axis in ("_x", "_y", "_z"):
        reach = reach.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    near = _distance_km(F.col("Latitude"), F.col("Longtitude"), F.col("_lat"), F.col("_lon")) <= radius_km
    around = (spots.drop("_n", "_supply").join(reach, ["Sector", "_x", "_y", "_z"]).filter(near)
              .groupBy(*place).agg(F.sum("_n").alias("_n"), F.sum("_supply").alias("_supply")))
    others = F.coalesce(F.col("_supply") - F.coalesce("supply", F.lit(0.0)), F.lit(0.0))
    return projects.join(around, place).select(
        "Project_Key", "Sector", "supply", (F.col("_n") - 1).alias("n_competitors"), others.alias("competing_supply"))
