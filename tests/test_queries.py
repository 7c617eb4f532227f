"""Compare the built-in jobs with their reference SQL on the smallest dataset, extended with edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from samewise.queries import (
    clusters,
    clusters_sql,
    features,
    features_sql,
    files,
    files_sql,
    graph_profiles,
    graph_profiles_sql,
    graphs,
    graphs_sql,
    learning,
    learning_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    streams,
    streams_sql,
)
from tests.helpers import row_multiset, connect_duckdb

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

REFERENCE_SQL = {
    records.link_one_attribute: records_sql.TITLE_LINKS,
    records.link_two_attributes: records_sql.PAPER_LINKS,
    records.link_all_attributes: records_sql.WHOLE_OFFER_LINKS,
    records.link_pruned_vocabulary: records_sql.PRUNED_OFFER_LINKS,
    records.link_records_exact: records_sql.PAPER_LINKS,
    records.link_offers: records_sql.OFFER_LINKS,
    records.dedupe_crawled_records: records_sql.CRAWL_DUPLICATES,
    records.link_records_to_graph: records_sql.TITLE_TO_LABEL_LINKS,
    records.link_by_rare_tokens: records_sql.RARITY_WEIGHTED_LINKS,
    records.nearest_records: records_sql.NEAREST_PAPERS,
    records.probe_saved_index: records_sql.BEST_TITLE_MATCHES,
    records.mutual_best_links: records_sql.MUTUAL_BEST_LINKS,
    records.unmatched_records: records_sql.UNMATCHED_PAPERS,
    records.linked_price_gaps: records_sql.PRICE_GAPS,
    features.distinct_records: features_sql.DISTINCT_CRAWL,
    features.profile_labelled: features_sql.LABELLED_PROFILES,
    features.profile_values: features_sql.VALUE_PROFILES,
    features.profile_id_values: features_sql.ID_VALUE_PROFILES,
    features.profile_id_labelled: features_sql.ID_LABELLED_PROFILES,
    features.profile_counts: features_sql.PROFILE_COUNTS,
    features.profile_tokens: features_sql.PROFILE_TOKENS,
    features.profile_content_tokens: features_sql.CONTENT_TOKENS,
    features.profiles_with_features: features_sql.PROFILES_WITH_FEATURES,
    features.offer_corpus: features_sql.OFFER_CORPUS,
    features.vocabulary_size: features_sql.VOCABULARY_SIZE,
    features.vocabulary_budgets: features_sql.VOCABULARY_BUDGETS,
    features.fit_vocabulary: features_sql.OFFER_VOCABULARY,
    features.count_vectorize: features_sql.OFFER_COUNT_VECTORS,
    features.entity_name_pieces: features_sql.EXPLODED_NAME_TOKENS,
    features.subject_count_vectors: features_sql.NAME_COUNT_VECTORS,
    graph_profiles.distinct_triples: graph_profiles_sql.DISTINCT_TRIPLES,
    graph_profiles.topical_triples: graph_profiles_sql.NON_METADATA_TRIPLES,
    graph_profiles.english_triples: graph_profiles_sql.ENGLISH_TRIPLES,
    graph_profiles.clean_triples: graph_profiles_sql.TRIPLE_OUTCOMES,
    graph_profiles.subject_names: graph_profiles_sql.SUBJECT_NAMES,
    graph_profiles.predicate_names: graph_profiles_sql.PREDICATE_NAMES,
    graph_profiles.cleaned_literals: graph_profiles_sql.CLEANED_LITERALS,
    graph_profiles.entity_attributes: graph_profiles_sql.ENTITY_ATTRIBUTES,
    graph_profiles.entity_profiles: graph_profiles_sql.ENTITY_PROFILES,
    graph_profiles.compared_values: graph_profiles_sql.COMPARED_VALUES,
    graph_profiles.gold_from_shared_ids: graph_profiles_sql.SHARED_NAMES,
    graphs.link_graphs: graphs_sql.MATCHES,
    graphs.resume_graph_linking: graphs_sql.MATCH_SCORES,
    graphs.candidate_profiles: graphs_sql.CANDIDATE_PROFILES,
    graphs.candidate_object_tokens: graphs_sql.CANDIDATE_OBJECT_TOKENS,
    graphs.graph_pair_scores: graphs_sql.PAIR_SCORES,
    graphs.pairs_with_similar_predicates: graphs_sql.SIMILAR_PREDICATE_PAIRS,
    graphs.pairs_with_similar_objects: graphs_sql.MATCHES,
    graphs.gold_predicate_similarity: graphs_sql.GOLD_PREDICATE_SIMILARITY,
    graphs.gold_name_similarity: graphs_sql.GOLD_NAME_SIMILARITY,
    graphs.dedupe_graph_entities: graphs_sql.DUPLICATE_ENTITIES,
    graphs.link_graphs_by_values: graphs_sql.VALUE_LINKS,
    graphs.link_graphs_by_aliases: graphs_sql.ALIAS_MATCHES,
    graphs.propagate_graph_matches: graphs_sql.PROPAGATED_MATCHES,
    graphs.align_predicates: graphs_sql.PREDICATE_ALIGNMENT,
    graphs.graph_release_diff: graphs_sql.RELEASE_DIFF,
    graphs.merge_graphs: graphs_sql.MERGED_GRAPH,
    graphs.resolve_redirects: graphs_sql.REDIRECT_TARGETS,
    graphs.repair_broken_references: graphs_sql.REFERENCE_REPAIRS,
    graphs.discover_link_keys: graphs_sql.LINK_KEYS,
    graphs.sameas_closure: graphs_sql.SAMEAS_GROUPS,
    streams.stream_graph_matches: graphs_sql.MATCH_SCORES,
    files.read_records: files_sql.CSV_RECORDS,
    files.read_gold_csv: files_sql.CSV_GOLD,
    files.read_gold_tsv: files_sql.TSV_GOLD,
    files.read_gold_files: files_sql.GOLD_LINE_COUNTS,
    files.read_ntriples: files_sql.DUMP_TRIPLES,
    files.audit_dump_files: files_sql.DUMP_AUDIT,
    files.link_csv_files: files_sql.CSV_LINKS,
    files.link_ntriples_files: files_sql.DUMP_MATCH_LINES,
    files.run_entry_point: files_sql.SCORES_BY_OPTION,
    files.write_matches: files_sql.MATCH_LINES,
    files.write_sameas_links: files_sql.SAMEAS_STATEMENTS,
    quality.evaluate_record_links: quality_sql.PAPER_LINK_SCORES,
    quality.evaluate_graph_matches: quality_sql.GRAPH_MATCH_SCORES,
    quality.confirmed_offer_links: quality_sql.CONFIRMED_OFFER_LINKS,
    quality.threshold_sweep: quality_sql.SCORES_BY_THRESHOLD,
    quality.compare_attribute_counts: quality_sql.SCORES_BY_ATTRIBUTE_COUNT,
    quality.compare_profile_forms: quality_sql.SCORES_BY_PROFILE_FORM,
    quality.vocabulary_factor_sweep: quality_sql.SCORES_BY_VOCABULARY_FACTOR,
    quality.cascade_funnel: quality_sql.SCORES_BY_STAGE,
    quality.cascade_threshold_grid: quality_sql.SCORES_BY_GRID_POINT,
    quality.record_link_errors: quality_sql.PAPER_LINK_ERRORS,
    quality.graph_gold_outcomes: quality_sql.GRAPH_GOLD_OUTCOMES,
    quality.token_blocking_baseline: quality_sql.TOKEN_BLOCKING_COSTS,
    profiling.attribute_quality: profiling_sql.ATTRIBUTE_QUALITY,
    profiling.costliest_tokens: profiling_sql.COSTLIEST_TOKENS,
    profiling.predicate_coverage: profiling_sql.PREDICATE_COVERAGE,
    profiling.local_name_collisions: profiling_sql.NAME_COLLISIONS,
    profiling.audit_gold_pairs: profiling_sql.GOLD_AUDIT,
    clusters.cluster_links: clusters_sql.PAPER_CLUSTERS,
    clusters.cluster_crawl_duplicates: clusters_sql.CRAWL_CLUSTERS,
    clusters.cluster_cohesion: clusters_sql.CLUSTER_COHESION,
    clusters.update_clusters: clusters_sql.CLUSTER_CHANGES,
    clusters.retract_records: clusters_sql.CLUSTERS_AFTER_DELETIONS,
    clusters.evaluate_clusters: clusters_sql.CLUSTER_SCORES,
    clusters.golden_records: clusters_sql.GOLDEN_RECORDS,
    learning.learn_distance_threshold: learning_sql.BEST_THRESHOLD_SCORES,
    streams.stream_link_crawl: streams_sql.LINKS_WITH_FIRST_DAY,
    streams.stream_daily_match_rate: streams_sql.DAILY_MATCH_RATES,
    streams.upsert_offer_links: streams_sql.LATEST_VERSION_LINKS,
    streams.stream_ingest_dumps: streams_sql.DUMP_PROFILES,
}


@pytest.fixture(scope="module")
def results(request, spark, odd_tables):
    """Yield a future per selected job. Jobs run concurrently because each is too small to use all cores."""

    def run_job(job):
        result_df = job(spark, odd_tables)
        return result_df.dtypes, row_multiset(result_df)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, odd_tables, job):
    dtypes, rows = results[job].result()
    connection = connect_duckdb(odd_tables)
    expected = connection.sql(REFERENCE_SQL[job])
    assert [name for name, _ in dtypes] == expected.columns
    assert [SQL_TYPES.get(dtype, dtype.upper()) for _, dtype in dtypes] == list(
        map(str, expected.types)
    )
    assert rows == row_multiset(expected.fetchall())
    assert rows
