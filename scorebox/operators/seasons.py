"""Season filtering and retention."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorebox.operators.ordering import number_seasons


class SeasonRange(NamedTuple):
    """An inclusive range of seasons from `first` to `last`. None leaves that end unbounded."""

    first: int | None = None
    last: int | None = None

    def select(self, df: DataFrame) -> DataFrame:
        if self.first is not None:
            df = df.filter(col("season") >= self.first)
        if self.last is not None:
            df = df.filter(col("season") <= self.last)
        return df


ALL_SEASONS = SeasonRange()


def with_season(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `season` from `matches`, dropping rows that have no match row."""
    return df.join(matches.select("match_id", "season"), "match_id")


def season_list(matches: DataFrame) -> DataFrame:
    """Return the distinct seasons in `matches`, in ascending order."""
    return number_seasons(matches.select("season").distinct())


def filter_recent_seasons(df: DataFrame, num_seasons: int | None) -> DataFrame:
    """Keep the latest `num_seasons` calendar years, counting years with no matches. None or 0 keeps all rows."""
    if not num_seasons:
        return df
    if num_seasons < 0:
        raise ValueError(f"cannot keep {num_seasons} seasons")
    latest_season = df.agg(F.max("season")).scalar()
    return df.filter(col("season") > latest_season - num_seasons)
