"""Every SQL-expressible job equals its DuckDB statement, on the odd-rows tables
(nulls, repeated rows and keys) and on the smallest scale."""

import os

import pytest

from polarix.plans import bayes, ingest, reference_sql, text_features
from tests.helpers import assert_same

CASES = {
    "scan_lines": (ingest.scan_lines, reference_sql.SCAN_LINES),
    "parse_lines_csv": (ingest.parse_lines_csv, reference_sql.PARSE_LINES_CSV),
    "parse_lines_split": (ingest.parse_lines_split, reference_sql.PARSE_LINES_SPLIT),
    "validate_lines": (ingest.validate_lines, reference_sql.VALIDATE_LINES),
    "ingest_summary": (ingest.ingest_summary, reference_sql.INGEST_SUMMARY),
    "encode_label": (ingest.encode_label, reference_sql.ENCODE_LABEL),
    "normalize_text": (ingest.normalize_text, reference_sql.NORMALIZE_TEXT),
    "prepare_corpus": (ingest.prepare_corpus, reference_sql.PREPARE_CORPUS),
    "prepare_corpus_split_mode": (ingest.prepare_corpus_split_mode, reference_sql.PREPARE_CORPUS_SPLIT_MODE),
    "parse_mode_differences": (ingest.parse_mode_differences, reference_sql.PARSE_MODE_DIFFERENCES),
    "train_validation_split": (ingest.train_validation_split, reference_sql.TRAIN_VALIDATION_SPLIT),
    "preview_rows": (ingest.preview_rows, reference_sql.PREVIEW_ROWS),
    "corpus_profile": (text_features.corpus_profile, reference_sql.CORPUS_PROFILE),
    "tokenize": (text_features.tokenize, reference_sql.TOKENIZE),
    "remove_stopwords": (text_features.remove_stopwords, reference_sql.REMOVE_STOPWORDS),
    "term_document_frequency": (text_features.term_document_frequency, reference_sql.TERM_DOCUMENT_FREQUENCY),
    "class_term_counts": (text_features.class_term_counts, reference_sql.CLASS_TERM_COUNTS),
    "build_vocabulary": (text_features.build_vocabulary, reference_sql.BUILD_VOCABULARY),
    "count_vectorize": (text_features.count_vectorize, reference_sql.COUNT_VECTORIZE),
    "vocabulary_coverage": (text_features.vocabulary_coverage, reference_sql.VOCABULARY_COVERAGE),
    "fit_naive_bayes_counts": (bayes.fit_naive_bayes_counts, reference_sql.FIT_NAIVE_BAYES_COUNTS),
    "score_naive_bayes_counts": (bayes.score_naive_bayes_counts, reference_sql.SCORE_NAIVE_BAYES_COUNTS),
    "indicative_terms": (bayes.indicative_terms, reference_sql.INDICATIVE_TERMS),
    "area_under_pr": (bayes.area_under_pr, reference_sql.AREA_UNDER_PR),
    "area_under_roc": (bayes.area_under_roc, reference_sql.AREA_UNDER_ROC),
    "roc_curve_points": (bayes.roc_curve_points, reference_sql.ROC_CURVE_POINTS),
    "pr_curve_points": (bayes.pr_curve_points, reference_sql.PR_CURVE_POINTS),
    "areas_by_product": (bayes.areas_by_product, reference_sql.AREAS_BY_PRODUCT),
    "bayes_validation_eval": (bayes.bayes_validation_eval, reference_sql.BAYES_VALIDATION_EVAL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)
