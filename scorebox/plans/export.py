"""Export the player rankings as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebox.models.expected_runs import score_balls
from scorebox.models.rankings import MIN_RANKED_BALLS, TOP_N, rank_against_model
from scorebox.sources.exports import write_csv
from scorebox.sources.scratch import materialize

# Maps each role to its export name and the header of its margin column.
EXPORTS = {
    "batter": ("batter_runs_above_expected", "runs_above_exp"),
    "bowler": ("bowler_runs_saved", "runs_saved"),
}


def export_player_rankings(
    deliveries: DataFrame, output_dir: str, min_balls: int = MIN_RANKED_BALLS
) -> DataFrame:
    """Fit the expected runs model on all balls, rank both roles against it, overwrite both CSVs and return the rankings."""
    rankings = materialize(rank_against_model(score_balls(deliveries), min_balls))
    for role, (export_name, margin_header) in EXPORTS.items():
        ranking = (
            rankings.filter(col("role") == role).orderBy("place").drop("role", "place")
        )
        headers = {"player_id": f"{role}_id", "player": role, "margin": margin_header}
        write_csv(ranking.withColumnsRenamed(headers), output_dir, export_name)
    return rankings


def get_top_rankings(rankings: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the `top_n` players for each role, as a preview."""
    top_players = rankings.filter(col("place") <= top_n).orderBy("role", "place")
    return top_players.select(
        "role", "place", "player", "balls", "margin", "per_100_balls"
    )
