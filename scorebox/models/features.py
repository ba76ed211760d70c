"""Features for the innings state before each ball, and the train/test split by season."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from scorebox.functions.rules import is_legal_ball
from scorebox.operators.innings import with_preceding_sums
from scorebox.schemas import DELIVERY_KEY

PROGRESS_COLUMNS = ["wickets_down", "balls_before"]
STATE_COLUMNS = ["innings", "over_no", *PROGRESS_COLUMNS]


@dataclass(frozen=True)
class Holdout:
    """Train on the seasons up to and including `train_through`, and test on the later `test_season`."""

    train_through: int = 2025
    test_season: int = 2026

    def __post_init__(self) -> None:
        if self.test_season <= self.train_through:
            raise ValueError(
                f"season {self.test_season} is used for training and cannot be the test season"
            )

    def is_train(self) -> Column:
        return col("season") <= self.train_through

    def is_test(self) -> Column:
        return col("season") == self.test_season


def legal_balls(
    deliveries: DataFrame, match_attributes: DataFrame | None = None, **extra_sums: str
) -> DataFrame:
    """Return the legal balls with `wickets_down` and `balls_before`. Arguments are passed to `with_preceding_sums`.

    The state is computed before illegal deliveries are filtered out, so a wicket on a wide counts for subsequent balls.
    """
    sum_columns = dict(wickets_down="is_wicket", balls_before="is_legal", **extra_sums)
    return with_preceding_sums(deliveries, match_attributes, **sum_columns).filter(
        is_legal_ball()
    )


def ball_features(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The input of the expected-runs model: the legal balls that have a match row, with their state and season."""
    balls = legal_balls(deliveries, matches.select("match_id", "season"))
    return balls.select(
        *DELIVERY_KEY, *PROGRESS_COLUMNS, "season", "runs_batter", "runs_total"
    )
