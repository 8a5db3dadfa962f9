"""Test that threshold sampling selects the same rows as sorting each source by its random draws."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from stridelake.llm.mixing import (
    MixPlan,
    weight_by_source,
    weight_round_robin,
    measure_documents,
    mix_sources,
)
from tests.building import make_df
from tests.comparing import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    collect_records,
)
from tests.llm import brute_force

WEIGHTS = {"hot": 1.0, "small": 6.0, "other": 2.5, None: 0.5}
BUDGETS = [0.1, 0.5, 1.5, 4.0]


def make_skewed_documents(spark, num_rows: int):
    source_expr = "CASE WHEN id % 50 = 0 THEN 'small' WHEN id % 10 = 1 THEN 'other' WHEN id % 10 > 2 THEN 'hot' END"
    text_expr = "repeat('word ', pmod(hash(id), 30))"
    return spark.range(num_rows).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_budgets_select_nested_draw_prefixes_closest_to_target(request, session):
    sizes_df = measure_documents(
        make_skewed_documents(request.getfixturevalue(session), 30_000)
    )
    plan = MixPlan.fit(sizes_df, weight_by_source(WEIGHTS), BUDGETS, max_passes=2.5)
    totals = dict(sizes_df.groupBy("source").sum("size").collect())
    previous_copies = Counter()
    for budget in BUDGETS:
        rows = collect_records(
            plan.with_copies(sizes_df, budget, col("draw")).orderBy("draw")
        )
        for source, target in brute_force.allocate_budget(
            totals, WEIGHTS, budget, 2.5
        ).items():
            source_rows = [row for row in rows if row["source"] == source]
            min_error = min(
                abs(word_count - target)
                for word_count in accumulate(
                    [row["size"] for row in source_rows] * 3, initial=0
                )
            )
            assert source_rows[0]["target"] == pytest.approx(target)
            assert abs(
                sum(row["size"] * row["copies"] for row in source_rows) - target
            ) == pytest.approx(min_error, abs=1e-6)
        current_copies = Counter(
            {row["doc_id"]: row["copies"] for row in rows if row["size"]}
        )
        assert previous_copies <= current_copies
        previous_copies = current_copies


def test_distinguishes_draws_differing_only_in_least_significant_bit(spark):
    sizes_df = make_df(
        spark,
        "source string, size bigint, draw bigint",
        [("a", 10, 2**59 + offset) for offset in (0, 1, 1, 2)],
    )
    plan = MixPlan.fit(sizes_df, weight_round_robin(1), [0.7], max_passes=1)
    copies_df = plan.with_copies(sizes_df, 0.7, col("draw"))
    assert_rows(
        copies_df.selectExpr("draw % 4", "copies"), [(0, 1), (1, 1), (1, 1), (2, 0)]
    )
    with pytest.raises(ValueError, match="budgets"):
        plan.with_copies(sizes_df, 0.8, col("draw"))


def test_mix_replicates_whole_rows_and_is_independent_of_partitioning(spark):
    docs_df = make_skewed_documents(spark, 500).withColumns(
        dict.fromkeys(["copies", "draw", "row", "size", "target"], lit("mine"))
    )
    mixed_df, repartitioned_mix_df = (
        mix_sources(df, weight_by_source({"small": 9, "hot": 1}), 0.3, 2)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert_results_equal(mixed_df, repartitioned_mix_df)
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()
    assert_rows(
        mixed_df.groupBy("source", "doc_id").count().drop("doc_id").distinct(),
        [("small", 2), ("hot", 1)],
    )
    assert "Sort" not in get_physical_plan(mixed_df)


def test_excludes_sources_without_weight_or_words(spark):
    docs_df = make_df(
        spark,
        "doc_id bigint, text string, source string",
        [(1, "a b", "idle"), (2, None, "void")],
    )
    assert mix_sources(docs_df, weight_by_source({"void": 1}), 1.0, 2).isEmpty()
