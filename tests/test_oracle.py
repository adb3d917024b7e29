"""Each query against equivalent SQL run by DuckDB over the same Parquet tables.

Runs on the sf0.01 tables and on the small 'odd' tables, which carry NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from helixmart import jobs
from helixmart.plans import approximate, freshness, lookup, marts, network, profiles, quality, rankings, releases

from conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    ("datasource_profile", jobs.datasource_profile, profiles.DATASOURCE_PROFILE_SQL, ()),
    ("datatype_profile", jobs.datatype_profile, profiles.DATATYPE_PROFILE_SQL, ()),
    ("disease_association_counts", jobs.disease_association_counts, profiles.DISEASE_ASSOCIATION_COUNTS_SQL, ()),
    ("target_association_counts", jobs.target_association_counts, profiles.TARGET_ASSOCIATION_COUNTS_SQL, ()),
    ("therapeutic_area_summary", jobs.therapeutic_area_summary, profiles.THERAPEUTIC_AREA_SUMMARY_SQL, ()),
    ("association_score_histogram", jobs.association_score_histogram, profiles.ASSOCIATION_SCORE_HISTOGRAM_SQL, ()),
    ("evidence_by_year", jobs.evidence_by_year, profiles.EVIDENCE_BY_YEAR_SQL, ()),
    ("evidence_per_pair_distribution", jobs.evidence_per_pair_distribution,
     profiles.EVIDENCE_PER_PAIR_DISTRIBUTION_SQL, ()),
    ("chromosome_association_density", jobs.chromosome_association_density,
     profiles.CHROMOSOME_ASSOCIATION_DENSITY_SQL, ()),
    ("pair_evidence_timeline", jobs.pair_evidence_timeline, profiles.PAIR_EVIDENCE_TIMELINE_SQL, ()),
    ("drug_target_indications", jobs.drug_target_indications, profiles.DRUG_TARGET_INDICATIONS_SQL, ()),
    ("genetic_best_signal", jobs.genetic_best_signal, profiles.GENETIC_BEST_SIGNAL_SQL, ()),
    ("datasource_scores_long", jobs.datasource_scores_long, profiles.DATASOURCE_SCORES_LONG_SQL, ()),
    ("datatype_score_pivot", jobs.datatype_score_pivot, profiles.DATATYPE_SCORE_PIVOT_SQL, ()),
    ("source_agreement", jobs.source_agreement, profiles.SOURCE_AGREEMENT_SQL, ()),
    ("literature_citation_counts", jobs.literature_citation_counts, profiles.LITERATURE_CITATION_COUNTS_SQL, ()),
    ("literature_target_cooccurrence", jobs.literature_target_cooccurrence,
     approximate.CO_CITED_GENE_PAIRS_SQL, ()),
    ("top_targets_per_disease", jobs.top_targets_per_disease, rankings.TOP_TARGETS_PER_DISEASE_SQL, ()),
    ("top_diseases_per_target", jobs.top_diseases_per_target, rankings.TOP_DISEASES_PER_TARGET_SQL, ()),
    ("association_percentile_within_disease", jobs.association_percentile_within_disease,
     rankings.ASSOCIATION_PERCENTILE_WITHIN_DISEASE_SQL, ()),
    ("tractable_top_associations", jobs.tractable_top_associations, rankings.TRACTABLE_TOP_ASSOCIATIONS_SQL, ()),
    ("safety_flagged_associations", jobs.safety_flagged_associations, rankings.SAFETY_FLAGGED_ASSOCIATIONS_SQL, ()),
    ("evidence_quarantine", jobs.evidence_quarantine, quality.EVIDENCE_QUARANTINE_SQL, ()),
    ("association_score_checks", jobs.association_score_checks, quality.ASSOCIATION_SCORE_CHECKS_SQL, ()),
    ("unmatched_association_keys", jobs.unmatched_association_keys, quality.UNMATCHED_ASSOCIATION_KEYS_SQL, ()),
    ("orphan_evidence_pairs", jobs.orphan_evidence_pairs, quality.ORPHAN_EVIDENCE_PAIRS_SQL, ()),
    ("association_duplicate_pairs", jobs.association_duplicate_pairs, quality.ASSOCIATION_DUPLICATE_PAIRS_SQL, ()),
    ("release_diff", jobs.release_diff, releases.RELEASE_DIFF_SQL, ()),
    ("largest_score_changes", jobs.largest_score_changes, releases.LARGEST_SCORE_CHANGES_SQL, ()),
    ("target_lookup", jobs.target_lookup, lookup.TARGET_LOOKUP_SQL, ()),
    ("disease_text_search", jobs.disease_text_search, lookup.DISEASE_TEXT_SEARCH_SQL, ()),
    ("disease_xref_map", jobs.disease_xref_map, lookup.DISEASE_XREF_MAP_SQL, ()),
    ("obsolete_symbol_map", jobs.obsolete_symbol_map, lookup.OBSOLETE_SYMBOL_MAP_SQL, ()),
    ("interaction_degree", jobs.interaction_degree, network.INTERACTION_DEGREE_SQL, ()),
    ("interaction_partner_diseases", jobs.interaction_partner_diseases, network.INTERACTION_PARTNER_DISEASES_SQL, ()),
    ("evidence_summary", jobs.evidence_summary, marts.EVIDENCE_SUMMARY_SQL, ("evidence_details",)),
    ("dimension_key_checks", jobs.dimension_key_checks, marts.DIMENSION_KEY_CHECKS_SQL, ()),
    ("top_associations", jobs.top_associations, marts.TOP_ASSOCIATIONS_SQL, ()),
    ("targets_for_disease", jobs.targets_for_disease, marts.TARGETS_FOR_DISEASE_SQL, ()),
    ("mart_by_therapeutic_area", jobs.mart_by_therapeutic_area, marts.MART_BY_AREA_SQL, ()),
    ("evidence_source_freshness", jobs.evidence_source_freshness, freshness.EVIDENCE_SOURCE_FRESHNESS_SQL, ()),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name,job,sql,unordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_equivalent_sql(spark, folder, name, job, sql, unordered):
    actual, cols = spark_rows(job(spark, folder), unordered)
    expected = duck_rows(duck(folder), sql, cols, unordered)
    assert_same_rows(actual, expected)


def test_mart_matches_equivalent_sql(spark, folder):
    mart = jobs.build_association_mart(spark, folder).drop("processed_at")
    unordered = ("evidence_details",)
    actual, cols = spark_rows(mart, unordered)
    assert_same_rows(actual, duck_rows(duck(folder), marts.MART_SQL, cols, unordered))


def test_enriched_associations_match_mart_columns(spark, folder):
    pairs = jobs.enrich_associations(spark, folder).drop("processed_at")
    actual, cols = spark_rows(pairs)
    assert_same_rows(actual, duck_rows(duck(folder), marts.MART_SQL, cols))
