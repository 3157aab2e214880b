"""Decode, filter and flatten the nested statuses of the raw feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions.clock import parse_instant, utc_date
from moodwire.functions.text import contains_keyword
from moodwire.operators.messages import validate_payload_fields, with_payload_fields

_REJECTION_RULES = {
    "id is missing or not an integer": "id IS NULL",
    "text is missing or not a string": "text IS NULL",
}


class Box(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


WORLD_BOUNDS = Box(west=-180, south=-90, east=180, north=90)


@dataclass(frozen=True)
class Subscription:
    """Filter criteria for statuses. A status must match every criterion that is not `None`."""

    keywords: Sequence[str] | None = ("covid19",)
    languages: Sequence[str] | None = ("en",)
    box: Box | None = None

    def select(self, statuses: DataFrame) -> DataFrame:
        """Return the matching statuses. Languages are matched exactly, and keywords with `contains_keyword`."""
        if self.languages is not None:
            statuses = statuses.filter(F.col("lang").isin(list(self.languages)))
        if self.keywords is not None:
            statuses = statuses.filter(contains_keyword("text", self.keywords))
        return (
            statuses if self.box is None else filter_by_bounding_box(statuses, self.box)
        )


DEFAULT_SUBSCRIPTION = Subscription()


def decode_statuses(lines: DataFrame) -> DataFrame:
    """Parse the feed's JSON lines into status fields and validate them. Notices are also marked as rejected."""
    validated = validate_payload_fields(
        with_payload_fields(lines, schemas.STATUS_SCHEMA), _REJECTION_RULES
    )
    return validated.withColumnRenamed("user", "author").withColumn(
        "created_at", parse_instant("created_at")
    )


def with_lon_lat(df: DataFrame) -> DataFrame:
    """Add `lon` and `lat` from the GeoJSON point of each status or post, without validating them."""
    return df.withColumns(
        {
            "lon": F.get("coordinates.coordinates", 0),
            "lat": F.get("coordinates.coordinates", 1),
        }
    )


def filter_by_bounding_box(df: DataFrame, box: Box = WORLD_BOUNDS) -> DataFrame:
    """Return the rows located within `box`, with `lon` and `lat` added. Null and NaN coordinates are excluded."""
    in_bounds = F.col("lon").between(box.west, box.east) & F.col("lat").between(
        box.south, box.north
    )
    return with_lon_lat(df).filter(in_bounds)


def flatten(statuses: DataFrame) -> DataFrame:
    """Flatten nested status fields into the post columns `geo`, `hashtags` and `user_location`."""
    flattened_cols = {
        "geo": F.col("geo.coordinates"),
        "hashtags": F.col("entities.hashtags.text"),
        "user_location": F.col("author.location"),
    }
    return statuses.withColumns(flattened_cols).drop("entities", "author", "place")


def compute_keyword_volume(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count rows and distinct statuses per day, keyword and language. A row counts once per matching keyword."""
    matches = F.array(
        *(
            F.when(contains_keyword("text", [keyword]), keyword)
            for keyword in dict.fromkeys(keywords)
        )
    )
    return (
        statuses.select(
            utc_date("fetched_at").alias("fetched_day"),
            F.explode(matches).alias("keyword"),
            "lang",
            "id",
        )
        .filter("keyword IS NOT NULL")
        .groupBy("fetched_day", "keyword", "lang")
        .agg(F.count("*").alias("n"), F.count_distinct("id").alias("distinct_statuses"))
    )
