"""The analyses over small tables with nulls, repeated rows and repeated keys."""

import pytest

from quarry.plans import forum, housing, indicators, players, shop
from tests.oracle import assert_same_rows

CASES = [
    (forum, "run_monthly_signups", "MONTHLY_SIGNUPS_SQL"),
    (forum, "run_spam_posts", "SPAM_POSTS_SQL"),
    (forum, "run_duplicate_targets", "DUPLICATE_TARGETS_SQL"),
    (forum, "run_null_profile", "NULL_PROFILE_SQL"),
    (housing, "run_zip_price_by_year", "ZIP_PRICE_BY_YEAR_SQL"),
    (housing, "run_house_price_ranks", "HOUSE_PRICE_RANKS_SQL"),
    (housing, "run_describe_columns", "DESCRIBE_COLUMNS_SQL"),
    (housing, "run_price_histogram", "PRICE_HISTOGRAM_SQL"),
    (indicators, "run_indicator_ranks", "INDICATOR_RANKS_SQL"),
    (indicators, "run_score_box_by_gdp_class", "SCORE_BOX_BY_GDP_CLASS_SQL"),
    (players, "run_snapshot_counter_deltas", "SNAPSHOT_COUNTER_DELTAS_SQL"),
    (players, "run_trophy_progress", "TROPHY_PROGRESS_SQL"),
    (players, "run_snapshot_deck_cost", "SNAPSHOT_DECK_COST_SQL"),
    (players, "run_arena_deck_cost", "ARENA_DECK_COST_SQL"),
    (players, "run_arena_wins_losses", "ARENA_WINS_LOSSES_SQL"),
    (players, "run_card_frequency", "CARD_FREQUENCY_SQL"),
    (forum, "run_duplicate_clusters", "DUPLICATE_CLUSTERS_SQL"),
    (shop, "run_quarterly_best_sellers", "QUARTERLY_BEST_SELLERS_SQL"),
    (shop, "run_top_revenue_product", "TOP_REVENUE_PRODUCT_SQL"),
    (shop, "run_top_email_domain", "TOP_EMAIL_DOMAIN_SQL"),
    (shop, "run_weekday_discount", "WEEKDAY_DISCOUNT_SQL"),
]


@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_odd_tables_match_sql(spark, odd_dir, module, fn, sql):
    assert_same_rows(getattr(module, fn)(spark, odd_dir), getattr(module, sql), odd_dir)
