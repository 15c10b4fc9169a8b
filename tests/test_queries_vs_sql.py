"""Every query with equivalent SQL matches DuckDB on the small and the odd tables."""

import os

import pytest

from oracle import assert_matches, duck
from sharedvocab.plans import corpora as co
from sharedvocab.plans import requests as rq
from sharedvocab.plans import shared_words as sw
from sharedvocab.plans import token_queries as tq
from sharedvocab.plans import word_lists as wl
from sharedvocab.streaming import ingest, live_ranking, word_counts

CASES = {
    "shared_words_total": (sw.shared_words_total, sw.SHARED_WORDS_TOTAL_SQL),
    "shared_words_left": (sw.shared_words_left, sw.SHARED_WORDS_LEFT_SQL),
    "shared_words_total_all": (sw.shared_words_total_all, sw.SHARED_WORDS_TOTAL_ALL_SQL),
    "shared_words_left_all": (sw.shared_words_left_all, sw.SHARED_WORDS_LEFT_ALL_SQL),
    "shared_words_named_files": (sw.shared_words_named_files, sw.SHARED_WORDS_NAMED_FILES_SQL),
    "shared_word_side_counts": (sw.shared_word_side_counts, sw.SHARED_WORD_SIDE_COUNTS_SQL),
    "variant_rank_comparison": (sw.variant_rank_comparison, sw.VARIANT_RANK_COMPARISON_SQL),
    "shard_top_n_merged": (sw.shard_top_n_merged, sw.SHARD_TOP_N_MERGED_SQL),
    "documents_shared_words_total": (sw.documents_shared_words_total, sw.DOCUMENTS_SHARED_WORDS_TOTAL_SQL),
    "documents_shared_words_left": (sw.documents_shared_words_left, sw.DOCUMENTS_SHARED_WORDS_LEFT_SQL),
    "clean_table_shared_words_total": (sw.clean_table_shared_words_total, sw.SHARED_WORDS_TOTAL_SQL),
    "tokenize_whitespace": (tq.tokenize_whitespace, tq.TOKENIZE_WHITESPACE_SQL),
    "tokenize_split": (tq.tokenize_split, tq.TOKENIZE_SPLIT_SQL),
    "anti_join_stopwords": (tq.anti_join_stopwords, tq.ANTI_JOIN_STOPWORDS_SQL),
    "semi_join_left": (tq.semi_join_left, tq.SEMI_JOIN_LEFT_SQL),
    "semi_join_both": (tq.semi_join_both, tq.SEMI_JOIN_BOTH_SQL),
    "intersect_vocabulary": (tq.intersect_vocabulary, tq.INTERSECT_VOCABULARY_SQL),
    "union_all_tokens": (tq.union_all_tokens, tq.UNION_ALL_TOKENS_SQL),
    "distinct_vocabulary": (tq.distinct_vocabulary, tq.DISTINCT_VOCABULARY_SQL),
    "word_count": (tq.word_count, tq.WORD_COUNT_SQL),
    "sort_by_count": (tq.sort_by_count, tq.SORT_BY_COUNT_SQL),
    "top_n": (tq.top_n, tq.TOP_N_SQL),
    "top_n_per_shard": (tq.top_n_per_shard, tq.TOP_N_PER_SHARD_SQL),
    "dedup_corpus_lines": (tq.dedup_corpus_lines, tq.DEDUP_CORPUS_LINES_SQL),
    "route_corpus": (tq.route_corpus, tq.ROUTE_CORPUS_SQL),
    "scan_stopwords": (tq.scan_stopwords, tq.SCAN_STOPWORDS_SQL),
    "merge_partial_counts": (tq.merge_partial_counts, tq.MERGE_PARTIAL_COUNTS_SQL),
    "merged_counts_top_n": (tq.merged_counts_top_n, tq.MERGED_COUNTS_TOP_N_SQL),
    "tokenizer_disagreement": (tq.tokenizer_disagreement, tq.TOKENIZER_DISAGREEMENT_SQL),
    "stopword_hits": (tq.stopword_hits, tq.STOPWORD_HITS_SQL),
    "corpus_token_stats": (co.corpus_token_stats, co.CORPUS_TOKEN_STATS_SQL),
    "top_words_per_corpus": (co.top_words_per_corpus, co.TOP_WORDS_PER_CORPUS_SQL),
    "corpus_overlap_all_pairs": (co.corpus_overlap_all_pairs, co.CORPUS_OVERLAP_ALL_PAIRS_SQL),
    "all_pairs_shared_words": (co.all_pairs_shared_words, co.ALL_PAIRS_SHARED_WORDS_SQL),
    "validate_requests": (rq.validate_requests, rq.VALIDATE_REQUESTS_SQL),
    "requested_comparisons": (rq.requested_comparisons, rq.REQUESTED_COMPARISONS_SQL),
    "ingest_landed_lines": (ingest.ingest_landed_lines, ingest.INGEST_LANDED_LINES_SQL),
    "stream_shared_words_total": (live_ranking.stream_shared_words_total, sw.SHARED_WORDS_TOTAL_SQL),
    "stream_shared_words_left": (live_ranking.stream_shared_words_left, sw.SHARED_WORDS_LEFT_SQL),
    "build_stopword_list": (wl.build_stopword_list, wl.BUILD_STOPWORD_LIST_SQL),
    "compacted_word_counts": (word_counts.compacted_word_counts, word_counts.CORPUS_WORD_COUNTS_SQL),
    "corpus_word_counts_upsert": (word_counts.corpus_word_counts_upsert, word_counts.CORPUS_WORD_COUNTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, duck(data_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    data_dir, con = tables
    query, sql = CASES[name]
    assert_matches(query(spark, data_dir), con, sql)
