"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

from contextlib import nullcontext

import pytest

from tests.comparing import assert_distributed, assert_matches_sql, checking_writes
from tunemill.plans import (
    loads,
    loads_sql,
    lookups,
    lookups_sql,
    matching,
    matching_sql,
    matrices,
    matrices_sql,
    networks,
    networks_sql,
    planning,
    planning_sql,
    release,
    release_sql,
    reports,
    reports_sql,
    responses,
    responses_sql,
    similarities,
    similarities_sql,
    upkeep,
    upkeep_sql,
)
from tunemill.streaming import backlog, backlog_sql, monitors, monitors_sql
from tunemill.streaming import loads as stream_loads
from tunemill.streaming import loads_sql as stream_loads_sql

REFERENCE_SQL = {
    backlog.stream_crawl_backlog: backlog_sql.STREAM_CRAWL_BACKLOG,
    release.recommendation_release: release_sql.RECOMMENDATION_RELEASE,
    lookups.stored_key_lookup: lookups_sql.STORED_KEY_LOOKUP,
    loads.comment_load: loads_sql.COMMENT_LOAD,
    loads.commenter_load: loads_sql.COMMENTER_LOAD,
    loads.rank_load: loads_sql.RANK_LOAD,
    loads.song_catalog_load: loads_sql.SONG_CATALOG_LOAD,
    loads.leftover_results_load: loads_sql.LEFTOVER_RESULTS_LOAD,
    loads.crawl_round: loads_sql.CRAWL_ROUND,
    loads.crawl_dead_ends: loads_sql.CRAWL_DEAD_ENDS,
    loads.open_worklist: loads_sql.OPEN_WORKLIST,
    loads.relation_insert_if_absent: loads_sql.RELATION_INSERT_IF_ABSENT,
    loads.load_outcome_counts: loads_sql.LOAD_OUTCOME_COUNTS,
    matching.song_name_matches: matching_sql.SONG_NAME_MATCHES,
    matching.user_name_lookalikes: matching_sql.USER_NAME_LOOKALIKES,
    matching.new_artist_matches: matching_sql.NEW_ARTIST_MATCHES,
    matching.song_duplicate_groups: matching_sql.SONG_DUPLICATE_GROUPS,
    matrices.rating_matrix_build: matrices_sql.RATING_MATRIX_BUILD,
    matrices.song_user_matrix_build: matrices_sql.SONG_USER_MATRIX_BUILD,
    matrices.rating_triples_csv: matrices_sql.RATING_TRIPLES_CSV,
    matrices.relation_compact: matrices_sql.RELATION_COMPACT,
    matrices.id_index_json: matrices_sql.ID_INDEX_JSON,
    matrices.matrix_reload_triples: matrices_sql.MATRIX_RELOAD_TRIPLES,
    matrices.matrix_coordinate_text: matrices_sql.MATRIX_COORDINATE_TEXT,
    matrices.rating_matrix_core: matrices_sql.RATING_MATRIX_CORE,
    matrices.matrix_stats: matrices_sql.MATRIX_STATS,
    matrices.user_vector_stats: matrices_sql.USER_VECTOR_STATS,
    matrices.user_gram_matrix: matrices_sql.USER_GRAM_MATRIX,
    matrices.listen_comment_product: matrices_sql.LISTEN_COMMENT_PRODUCT,
    matrices.song_transition_matrix: matrices_sql.SONG_TRANSITION_MATRIX,
    matrices.matrix_index_extend: matrices_sql.MATRIX_INDEX_EXTEND,
    monitors.stream_page_progress: monitors_sql.STREAM_PAGE_PROGRESS,
    monitors.stream_fetch_health: monitors_sql.STREAM_FETCH_HEALTH,
    networks.crawl_reach_depth: networks_sql.CRAWL_REACH_DEPTH,
    networks.listening_components: networks_sql.LISTENING_COMPONENTS,
    planning.comment_worklist_seed: planning_sql.COMMENT_WORKLIST_SEED,
    planning.user_worklist_seed: planning_sql.USER_WORKLIST_SEED,
    planning.comment_page_fanout: planning_sql.COMMENT_PAGE_FANOUT,
    planning.comment_request_plan: planning_sql.COMMENT_REQUEST_PLAN,
    planning.retry_worklist: planning_sql.RETRY_WORKLIST,
    planning.queue_depths: planning_sql.QUEUE_DEPTHS,
    planning.user_frontier: planning_sql.USER_FRONTIER,
    planning.song_frontier: planning_sql.SONG_FRONTIER,
    planning.comment_page_gaps: planning_sql.COMMENT_PAGE_GAPS,
    planning.comment_coverage: planning_sql.COMMENT_COVERAGE,
    reports.song_chart: reports_sql.SONG_CHART,
    reports.artist_audience: reports_sql.ARTIST_AUDIENCE,
    reports.user_top_artists: reports_sql.USER_TOP_ARTISTS,
    reports.song_engagement: reports_sql.SONG_ENGAGEMENT,
    reports.top_comments_per_song: reports_sql.TOP_COMMENTS_PER_SONG,
    reports.daily_comment_activity: reports_sql.DAILY_COMMENT_ACTIVITY,
    reports.playlist_tag_stats: reports_sql.PLAYLIST_TAG_STATS,
    reports.playlist_creator_groups: reports_sql.PLAYLIST_CREATOR_GROUPS,
    responses.playlist_extract: responses_sql.PLAYLIST_EXTRACT,
    responses.comment_response_triage: responses_sql.COMMENT_RESPONSE_TRIAGE,
    responses.rank_response_triage: responses_sql.RANK_RESPONSE_TRIAGE,
    responses.playlist_response_triage: responses_sql.PLAYLIST_RESPONSE_TRIAGE,
    responses.comments_flatten: responses_sql.COMMENTS_FLATTEN,
    responses.ranked_songs_flatten_weekly: responses_sql.RANKED_SONGS_FLATTEN_WEEKLY,
    similarities.user_similarity_euclidean: similarities_sql.USER_SIMILARITY_EUCLIDEAN,
    similarities.user_similarity_pearson: similarities_sql.USER_SIMILARITY_PEARSON,
    similarities.user_similarity_pearson_raw: similarities_sql.USER_SIMILARITY_PEARSON_RAW,
    similarities.user_taste_drift: similarities_sql.USER_TASTE_DRIFT,
    similarities.user_nearest_neighbours: similarities_sql.USER_NEAREST_NEIGHBOURS,
    similarities.song_nearest_neighbours: similarities_sql.SONG_NEAREST_NEIGHBOURS,
    similarities.recommend_user_based: similarities_sql.RECOMMEND_USER_BASED,
    similarities.recommend_song_based: similarities_sql.RECOMMEND_SONG_BASED,
    similarities.recommender_evaluation: similarities_sql.RECOMMENDER_EVALUATION,
    similarities.neighbour_score_prediction: similarities_sql.NEIGHBOUR_SCORE_PREDICTION,
    similarities.similarity_refresh: similarities_sql.SIMILARITY_REFRESH,
    similarities.approx_similar_listeners: similarities_sql.SIMILAR_LISTENERS,
    similarities.approx_song_cosine: similarities_sql.SONG_COSINE,
    stream_loads.stream_comment_load: stream_loads_sql.STREAM_COMMENT_LOAD,
    stream_loads.stream_rank_load: stream_loads_sql.STREAM_RANK_LOAD,
    stream_loads.stream_user_frontier: stream_loads_sql.STREAM_USER_FRONTIER,
    stream_loads.stream_ratings_upsert: stream_loads_sql.STREAM_RATINGS_UPSERT,
    upkeep.duplicate_key_repair: upkeep_sql.DUPLICATE_KEY_REPAIR,
    upkeep.orphan_key_audit: upkeep_sql.ORPHAN_KEY_AUDIT,
    upkeep.comment_likes_upsert: upkeep_sql.COMMENT_LIKES_UPSERT,
    upkeep.user_profile_history: upkeep_sql.USER_PROFILE_HISTORY,
}

EMPTY_ON_EDGE_CASE_TABLES = {loads.crawl_dead_ends, matrices.rating_matrix_core}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(spark, tables, checked_writes, name, job):
    with checking_writes(spark) if name == "odd" else nullcontext():
        result_df = job(spark, tables[name])
    assert_distributed(result_df)
    n_rows = assert_matches_sql(result_df, tables[name], REFERENCE_SQL[job])
    assert (
        n_rows
        or name == "empty"
        or (name == "odd" and job in EMPTY_ON_EDGE_CASE_TABLES)
    )
