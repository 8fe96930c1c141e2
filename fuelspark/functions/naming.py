"""Region slugs and snapshot file names, and parsing those names back."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelspark.session import NEW_YORK

# History file names: gas_{slug}_{yyyy-MM-dd}_{HH-mm}.csv; the slug group is greedy.
SNAPSHOT_NAME_PATTERN = r"^gas_(.+)_(\d{4}-\d{2}-\d{2})_(\d{2}-\d{2})\.csv$"


def region_slug(name: Column) -> Column:
    """File-safe region name: '/' and ' ' become '_', then everything but Unicode letters,
    digits, '_' and '-' is removed. Runs of '_' are kept."""
    return F.regexp_replace(F.translate(name, "/ ", "__"), r"[^\p{L}\p{Nd}_\-]", "")


def local_time(ts: Column) -> Column:
    """A UTC instant as New York wall-clock time (the session runs in UTC)."""
    return F.from_utc_timestamp(ts, NEW_YORK)


def snapshot_date(ts: Column) -> Column:
    return F.date_format(local_time(ts), "yyyy-MM-dd")


def snapshot_time(ts: Column) -> Column:
    """Local hour and minute; seconds are dropped, not rounded."""
    return F.date_format(local_time(ts), "HH-mm")


def snapshot_file_name(slug: Column, date: Column, time: Column) -> Column:
    return F.concat(F.lit("gas_"), slug, F.lit("_"), date, F.lit("_"), time, F.lit(".csv"))


def latest_file_name(slug: Column) -> Column:
    return F.concat(F.lit("latest_"), slug, F.lit(".csv"))


def parse_snapshot_name(file_name: Column) -> Column:
    """Struct of (region_slug, snapshot_date, snapshot_time) parsed from a history file
    name, or null when the name does not match. Dates and times are not validated."""
    matches = file_name.rlike(SNAPSHOT_NAME_PATTERN)
    # Date and time have fixed places before ".csv". Only a name that ends in a line break, which
    # the pattern allows too, takes a search for each part.
    plain, length = file_name.endswith(".csv"), F.length(file_name)

    def part(group: int, start: Column, size: Column) -> Column:
        return F.when(plain, F.substring(file_name, start, size)).otherwise(
            F.regexp_extract(file_name, SNAPSHOT_NAME_PATTERN, group))

    return F.when(matches, F.struct(
        part(1, F.lit(5), length - 25).alias("region_slug"),
        part(2, length - 19, F.lit(10)).alias("snapshot_date"),
        part(3, length - 8, F.lit(5)).alias("snapshot_time"),
    ))
