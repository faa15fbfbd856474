"""Bandit statistics and arm selection over the logged rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import bandits
from sparkrec.plans.common import bandit_rows
from sparkrec.sources.tables import load_table


def _stats(spark, data_dir) -> DataFrame:
    log = load_table(spark, data_dir, "bandit_log").select("context_id", "arm_id")
    # arms and contexts seen anywhere in the log: two short lists
    arms = sorted(r[0] for r in log.select("arm_id").where(F.col("arm_id").isNotNull()).distinct().collect())
    contexts = sorted(r[0] for r in log.select("context_id").where(F.col("context_id").isNotNull())
                      .distinct().collect())
    return bandits.arm_statistics(bandit_rows(spark, data_dir), arms, contexts)


def arm_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulls, reward sum and mean per context and arm, unplayed arms included."""
    return _stats(spark, data_dir)


ARM_STATISTICS_SQL = """
WITH b AS (SELECT DISTINCT ON (event_id) * FROM bandit_log ORDER BY event_id),
r AS (SELECT * FROM b WHERE reward IS NOT NULL),
g AS (SELECT c.context_id, a.arm_id FROM (SELECT DISTINCT context_id FROM bandit_log) c,
                                         (SELECT DISTINCT arm_id FROM bandit_log) a),
s AS (SELECT context_id, arm_id, count(*) AS pulls, sum(reward)::BIGINT AS reward_sum FROM r GROUP BY 1, 2)
SELECT g.context_id, g.arm_id, coalesce(s.pulls, 0) AS pulls, coalesce(s.reward_sum, 0) AS reward_sum,
       CASE WHEN s.pulls > 0 THEN s.reward_sum / s.pulls END AS mean
FROM g LEFT JOIN s USING (context_id, arm_id)
"""


def ucb_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per context the arm with the highest upper confidence bound."""
    return bandits.ucb_select(_stats(spark, data_dir))


UCB_SELECT_SQL = "WITH st AS (" + ARM_STATISTICS_SQL.strip() + """),
t AS (SELECT context_id, sum(pulls) + 1 AS t FROM st GROUP BY 1),
bd AS (SELECT st.context_id, st.arm_id,
              CASE WHEN pulls > 0 THEN mean + sqrt(2 * ln(t.t) / pulls) ELSE 1.0 END AS bound
       FROM st JOIN t USING (context_id))
SELECT context_id, arg_max(arm_id, (bound, -arm_id)) AS arm_id, max(bound) AS bound FROM bd GROUP BY 1
"""


def thompson_select(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per context the arm with the largest seeded Beta(1 + wins, 1 + losses) draw."""
    return bandits.thompson_select(_stats(spark, data_dir), seed)
