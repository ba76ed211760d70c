"""Scalability tests: hot key distribution, correctness when groups span partitions, and query plan efficiency."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from scorebox.models.rankings import top_against_over_means
from scorebox.operators import ordering, skew
from scorebox.operators.components import connected_components
from scorebox.operators.matchups import matchup_search, matchups_vs_baseline
from scorebox.operators.ordering import (
    add_row_number,
    add_running_totals,
    add_rolling_totals,
)
from scorebox.plans.dashboard import extract_dashboard
from scorebox.sources.dataset import Dataset
from scorebox.sources.scratch import materialize
from scorebox.sources.store import TableStore
from tests.awkward import awkward_tables
from tests.builders import write_dataset
from tests.compare import assert_tables_equal, rows_of, run_sql
from tests.queries import QUERIES, STATEMENTS


@pytest.fixture
def lopsided(uncoalesced) -> DataFrame:
    """Return a skewed DataFrame with a third of the rows each for one hot key, the null key, and many small keys."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, (col("id") % 100).cast("string")
    )
    return uncoalesced.range(3000).select(
        "id", key.alias("key"), pmod(F.hash("id"), 7).alias("amount")
    )


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return re.sub(
        r"== Initial Plan ==.*",
        "",
        df._jdf.queryExecution().executedPlan().toString(),
        flags=re.DOTALL,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_reduces_skew(lopsided, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    lookup = (
        lopsided.where(~col("key").eqNullSafe("7"))
        .groupBy("key")
        .agg(F.sum("amount").alias("total"))
    )
    joined_df = skew.salted_join(
        lopsided, lookup, ["key"], skew.find_hot_keys(lopsided, "key"), ["id"], how
    )
    assert rows_of(joined_df) == rows_of(lopsided.join(lookup, "key", how))
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_salted_join_keeps_keys_beyond_hot_key_limit(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    hot_keys = skew.find_hot_keys(lopsided, "key")
    lookup = lopsided.groupBy("key").count()
    assert [num_salts for _, num_salts in hot_keys.collect()] == [500, 5, 5]
    assert rows_of(
        skew.salted_join(lopsided, lookup, ["key"], hot_keys, ["id"])
    ) == rows_of(lopsided.join(lookup, "key"))


def test_running_and_rolling_totals_match_window_functions(lopsided):
    order_by = [desc("amount"), "id"]
    running_df = add_running_totals(
        lopsided, ["key"], order_by, {"position": lit(1), "so_far": col("amount")}
    )
    rolling_df = add_rolling_totals(
        running_df, ["key"], "position", 5, {"lately": col("amount")}, rows_per_block=3
    )
    window = Window.partitionBy("key").orderBy(*order_by)
    rolling_sum = F.sum("amount").over(window.rowsBetween(-4, 0))
    expected_df = lopsided.select(
        "*", row_number().over(window), F.sum("amount").over(window), rolling_sum
    )
    assert rows_of(rolling_df) == rows_of(expected_df)
    assert (
        running_df.where("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_global_row_number_uses_multiple_partitions(lopsided):
    order_by = [desc_nulls_first("key"), "id"]
    ranked_df = add_row_number(lopsided, order_by)
    assert rows_of(ranked_df) == rows_of(
        lopsided.select("*", row_number().over(Window.orderBy(*order_by)))
    )
    assert (
        ranked_df.select("place", spark_partition_id().alias("task"))
        .toPandas()["task"]
        .nunique()
        > 1
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(700, 900)),
    ]
    edges += [rng.sample(range(300, 600), 2) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    actual_df = connected_components(edges_df)
    assert rows_of(actual_df) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


@pytest.mark.parametrize(
    "name",
    ["matchups_vs_baseline", "player_identity_groups", "batter_form", "venue_report"],
)
def test_results_match_sql_when_groups_are_split(
    uncoalesced, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 3)
    assert_tables_equal(
        QUERIES[name](uncoalesced, awkward_folder).toArrow(),
        run_sql(STATEMENTS[name], awkward_folder),
    )


@pytest.fixture(scope="module")
def marathon_folder(tmp_path_factory) -> str:
    """Write the edge-case dataset, skewed so that one innings holds a third of all deliveries."""
    tables = awkward_tables()
    base_rows = tables["raw_deliveries"]
    skewed_rows = [
        {
            **row,
            "match_id": "empty",
            "innings": 1,
            "over_no": i // 7,
            "ball_in_over": i % 7 + 1,
        }
        for i, row in enumerate(base_rows[::2])
    ]
    return write_dataset(
        tmp_path_factory.mktemp("marathon"),
        **{**tables, "raw_deliveries": base_rows + skewed_rows}
    )


@pytest.mark.parametrize(
    "name", ["ball_features", "wicket_stands", "batting_scorecards", "chase_progress"]
)
def test_results_match_sql_with_skewed_innings(uncoalesced, marathon_folder, name):
    assert_tables_equal(
        QUERIES[name](uncoalesced, marathon_folder).toArrow(),
        run_sql(STATEMENTS[name], marathon_folder),
    )


def test_skewed_innings_spans_multiple_partitions(uncoalesced, marathon_folder):
    balls = (
        QUERIES["ball_features"](uncoalesced, marathon_folder)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert balls.groupby(["match_id", "innings"])["task"].nunique()["empty", 1] > 1


@pytest.mark.parametrize("name", ["ball_features", "batting_scorecards"])
def test_only_skewed_innings_is_range_partitioned_and_materialized(
    uncoalesced, marathon_folder, monkeypatch, name
):
    materialized = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert "rangepartitioning" not in get_final_plan(
        QUERIES[name](uncoalesced, marathon_folder)
    )
    assert [
        rows_of(df.select("match_id", "innings").distinct()) for df in materialized
    ] == [[("empty", 1)]]


def test_group_total_matches_window_function_and_reduces_skew(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 20)
    df = lopsided.dropna()
    totals_df = skew.with_group_total(df, "key", F.sum("amount"), "total", ["id"])
    assert rows_of(totals_df) == rows_of(
        df.withColumn("total", F.sum("amount").over(Window.partitionBy("key")))
    )
    assert (
        totals_df.select("*", spark_partition_id().alias("task"))
        .toPandas()["task"]
        .value_counts()
        .max()
        < 500
    )


SCAN_COUNT_CASES = {
    "matchups_vs_baseline": (
        lambda deliveries, _: matchups_vs_baseline(deliveries).collect(),
        1,
    ),
    "matchup_search": (
        lambda deliveries, _: matchup_search(deliveries, "a").collect(),
        1,
    ),
    "top_vs_over_baseline": (
        lambda deliveries, _: top_against_over_means(deliveries).collect(),
        1,
    ),
    "dashboard": (
        lambda *tables: extract_dashboard(
            *tables, TableStore.temporary(tables[0].sparkSession)
        ),
        2,
    ),
}


@pytest.mark.parametrize("name", SCAN_COUNT_CASES)
def test_deliveries_scan_count_at_runtime(uncoalesced, sample_folder, name):
    dataset = Dataset(uncoalesced, sample_folder)
    rows_read = uncoalesced.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    run_query, expected_scans = SCAN_COUNT_CASES[name]
    run_query(
        dataset.deliveries.mapInArrow(count_rows, dataset.deliveries.schema),
        dataset.matches,
    )
    assert rows_read.value == expected_scans * dataset.deliveries.count()


@pytest.mark.parametrize(
    "name",
    ["top_runs_saved", "run_quality_checks", "player_name_history", "season_leaders"],
)
def test_plan_scans_deliveries_once(uncoalesced, sample_folder, name):
    scans = re.findall(
        r"FileScan parquet \[([^]]*)\]",
        get_final_plan(QUERIES[name](uncoalesced, sample_folder)),
    )
    assert (
        sum("bowler_id" in columns or "is_legal" in columns for columns in scans) == 1
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [("ball_features", 2), ("wicket_stands", 1), ("innings_totals", 1)],
)
def test_joins_windows_and_aggregates_share_shuffles(
    uncoalesced, sample_folder, name, shuffles
):
    assert (
        get_final_plan(QUERIES[name](uncoalesced, sample_folder)).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


def test_season_filter_is_pushed_down(spark, sample_folder):
    assert (
        "PushedFilters: [IsNotNull(season), GreaterThanOrEqual(season,2016)"
        in get_final_plan(QUERIES["phase_by_season"](spark, sample_folder))
    )


@pytest.mark.parametrize("name", ["season_leaders", "top_vs_over_baseline"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_folder, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(QUERIES[name](spark, sample_folder)),
    )


def test_each_document_is_parsed_once(spark, sample_folder):
    plan = get_final_plan(QUERIES["flatten_deliveries"](spark, sample_folder))
    assert plan.count("from_json(StructField(documents") == 1
