from linkloom.plans.ranking import rank_edge_table
from linkloom.plans.ranking_sql import EDGE_TABLE_RANKS
from tests.compare import assert_matches_sql
from tests.losses import losing_shuffle_output


def test_ranking_recovers_from_lost_shuffle_output(spark, tiny_wiki):
    with losing_shuffle_output(spark):
        assert_matches_sql(
            rank_edge_table(spark, tiny_wiki), EDGE_TABLE_RANKS, tiny_wiki
        )
