"""Named jobs: every ready-made analysis that reads a folder of Parquet or CSV tables.

Each entry takes ``(spark, source_dir)`` and returns a DataFrame; report jobs also
store their results as catalog tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (comparable_sales, forum, forum_activity, forum_network, forum_upkeep, housing, indicators,
                          player_groups, player_history, players, related_questions, retail, search_posts, shop,
                          shop_records, shop_sales, survival)
from quarry.streaming import jobs as incremental

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """All named jobs, by name."""
    named: dict[str, Job] = {
        "forum_dump_ingest": forum.ingest_forum_dump,
        "forum_report": forum.forum_report,
        "forum_csv_report": forum.forum_csv_report,
        "house_report": housing.house_report,
        "country_report": indicators.country_report,
        "player_dashboard_refresh": players.player_dashboard_refresh,
        "bike_orders_clean": shop.bike_orders_clean,
        "bike_results_bundle": shop.bike_results_bundle,
        "spam_posts_stream": incremental.run_spam_posts_stream,
        "spam_bursts_stream": incremental.run_spam_bursts_stream,
        "win_streak_stream": incremental.run_win_streak_stream,
        "snapshot_stream_ingest": incremental.run_snapshot_stream_ingest,
        "forum_votes_upsert": incremental.run_forum_votes_upsert,
        "player_latest_upsert": incremental.run_player_latest_upsert,
    }
    for module in (comparable_sales, forum, forum_activity, forum_network, forum_upkeep, housing, indicators, player_groups,
                   player_history, players, related_questions, retail, search_posts, shop, shop_records, shop_sales, survival):
        for attr in dir(module):
            if attr.startswith("run_"):
                named.setdefault(attr[len("run_"):], getattr(module, attr))
    return dict(sorted(named.items()))
