"""Runnable jobs: each takes a session and the folder of a landed release.

Every job reads the release's tables (``<root>/<dataset>.parquet`` or
``<root>/<dataset>/``), runs its models as one lazy plan and returns a
DataFrame.  Jobs that publish tables write under the session's shared work
folder (see ``helixmart.session.shared_root``).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixmart.operators.checks import key_violations
from helixmart.operators.joins import maybe_broadcast
from helixmart.operators.ranking import filter_ilike, filter_threshold, sort_desc, top_k
from helixmart.operators.summary import PAIR
from helixmart.operators.summary import evidence_summary as summarize_evidence
from helixmart.plans import (approximate, drugs, enrichment, freshness, genome, lookup, mapping, marts, network, ontology,
                             prediction, profiles, quality, rankings, releases, scoring, staging)
from helixmart.plans import evidence as evidence_ops
from helixmart.sources import file_sync, loaders, raw_landing, versions
from helixmart.sources import release as release_ops
from helixmart.streaming import jobs as streams
from helixmart.session import DEFAULT_CONF, apply_job_settings, cut_lineage, new_run_folder
from helixmart.sources import catalog
from helixmart.sources.tables import DATASETS, MODELLED_DATASETS, path_exists, dataset_path, scan_flat, scan_partitioned


# ----------------------------------------------------------------------------- inputs

def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw dataset of a release; evidence may be split into source folders."""
    apply_job_settings(spark)
    if name == "evidence":
        return scan_partitioned(spark, root, "evidence", "sourceId")
    return scan_flat(spark, root, name)


def staged(spark: SparkSession, root: str, processed_at=None) -> dict[str, DataFrame]:
    """The four staging models of a release, lazily."""
    return {
        "targets": staging.stage_targets(read_raw(spark, root, "targets"), processed_at),
        "diseases": staging.stage_diseases(read_raw(spark, root, "diseases"), processed_at),
        "evidence": staging.stage_evidence(read_raw(spark, root, "evidence"), processed_at),
        "associations": staging.stage_associations(read_raw(spark, root, "associations"), processed_at),
    }


def typed_models(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The typed columns of some staging models, without the raw rows and load times that marts don't read."""
    return {name: staging.typed(read_raw(spark, root, name), versions.MODELS[name]) for name in names or versions.MODELS}


def mart_of(spark: SparkSession, root: str, associations: str = "associations",
            processed_at=None, staged_models: dict | None = None) -> DataFrame:
    """The association mart of a release as a lazy plan (not published)."""
    s = staged_models or typed_models(spark, root)
    assoc = (s["associations"] if associations == "associations"
             else staging.stage_associations(read_raw(spark, root, associations), processed_at))
    return marts.mart_for_release(assoc, s["targets"], s["diseases"], s["evidence"], processed_at)


# ----------------------------------------------------------------------------- staging

def stage_targets(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_targets(read_raw(spark, root, "targets"))


def stage_diseases(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_diseases(read_raw(spark, root, "diseases"))


def stage_evidence(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_evidence(read_raw(spark, root, "evidence"))


def stage_associations(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_associations(read_raw(spark, root, "associations"))


# ----------------------------------------------------------------------------- models

def enrich_associations(spark: SparkSession, root: str) -> DataFrame:
    s = typed_models(spark, root, "associations", "targets", "diseases")
    return marts.enrich_associations(s["associations"], s["targets"], s["diseases"])


def evidence_summary(spark: SparkSession, root: str) -> DataFrame:
    ev = staging.typed(read_raw(spark, root, "evidence"), staging.EVIDENCE_FIELDS)
    return summarize_evidence(ev.select("target_id", "disease_id", "datasource", "score", "date"))


def dimension_key_checks(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and missing ids of the gene and disease tables."""
    t = read_raw(spark, root, "targets").select("id")
    d = read_raw(spark, root, "diseases").select("id")
    return key_violations(t, "id", "targets").unionByName(key_violations(d, "id", "diseases"))


def build_mart(spark: SparkSession, root: str, out_root: str, version: str | None = None,
               associations: str = "associations", processed_at=None) -> str:
    """Build and publish ``marts.target_disease_associations`` from one release.

    Reads and types the four datasets, records the key tests of both
    dimensions in ``checks.dimension_key_violations``, writes the mart to a new
    version folder and points the table at it, replacing the previous mart in
    full.  Returns the table name.
    """
    missing = [n for n in MODELLED_DATASETS
               if n != "associations" and not path_exists(spark, dataset_path(spark, root, n))]
    if associations and not path_exists(spark, dataset_path(spark, root, associations)):
        missing.append(associations)
    if missing:
        raise FileNotFoundError(f"release at {root} lacks modelled datasets: {missing}")
    s = typed_models(spark, root)
    checks = key_violations(s["targets"].select("id"), "id", "targets").unionByName(
        key_violations(s["diseases"].select("id"), "id", "diseases"))
    catalog.publish_table(spark, checks, "dimension_key_violations", "checks", out_root, version)
    mart = mart_of(spark, root, associations, processed_at, s)
    return catalog.publish_table(spark, mart, "target_disease_associations", "marts", out_root, version)


def build_association_mart(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "mart")
    return spark.table(build_mart(spark, root, out))


def mart_invariant_checks(spark: SparkSession, root: str) -> DataFrame:
    """Check a mart built from the release; the published one stays as it is."""
    return marts.mart_invariants(cut_lineage(mart_of(spark, root)), read_raw(spark, root, "associations"))


def export_by_area(spark: SparkSession, mart: DataFrame, out_root: str, version: str | None = None) -> str:
    """Publish ``marts.associations_by_area``: one folder per therapeutic area.

    Each export is a new version folder and the table is re-pointed to it, so
    the previous export is replaced in full.  No shuffle before the write:
    every task writes its rows of each area, so a large area spreads over all
    tasks.
    """
    return catalog.publish_table(spark, marts.mart_by_area(mart), "associations_by_area", "marts", out_root,
                                 version, partition_by=["therapeutic_area"])


def mart_by_therapeutic_area(spark: SparkSession, root: str) -> DataFrame:
    """Export the mart split by therapeutic area and read all areas back."""
    out = new_run_folder(spark, "mart-by-area")
    back = spark.table(export_by_area(spark, mart_of(spark, root), out))
    return back.select("therapeutic_area", "target_id", "disease_id", "target_symbol", "disease_name",
                       "association_score", "evidence_count")


# ----------------------------------------------------------------------------- end-user queries

def with_evidence(spark: SparkSession, root: str, pairs: DataFrame, few: bool = False) -> DataFrame:
    """The mart rows of some enriched ``pairs``; only their evidence is aggregated.

    ``few`` tells that a limit bounds the pairs, so that their size needs no check.
    """
    pairs = cut_lineage(pairs)
    wanted = pairs.select("target_id", "disease_id").distinct()
    wanted = F.broadcast(wanted) if few else maybe_broadcast(wanted)
    evidence = staging.typed(read_raw(spark, root, "evidence"), staging.EVIDENCE_FIELDS).join(wanted, ["target_id", "disease_id"], "left_semi")
    return marts.association_mart(pairs, evidence)


def top_associations(spark: SparkSession, root: str, min_score: float = 0.7, k: int = 100) -> DataFrame:
    """The k strongest associations above ``min_score`` with symbol, disease and evidence count."""
    ties = ("target_id", "disease_id", "target_symbol", "disease_name")
    strong = filter_threshold(enrich_associations(spark, root), "association_score", min_score)
    best = with_evidence(spark, root, top_k(strong, "association_score", k, *ties), few=True)
    return top_k(best, "association_score", k, *ties).select("target_symbol", "disease_name", "association_score", "evidence_count")


def targets_for_disease(spark: SparkSession, root: str, pattern: str = "%diabetes%") -> DataFrame:
    """Every gene associated with diseases whose name matches ``pattern``, strongest first."""
    hits = filter_ilike(enrich_associations(spark, root), "disease_name", pattern)
    return sort_desc(with_evidence(spark, root, hits), "association_score").select(
        "target_id", "target_symbol", "target_name", "association_score", "evidence_count")


# ----------------------------------------------------------------------------- profiles and reports

def _raw(spark, root, *names):
    return [read_raw(spark, root, n) for n in names]


def datasource_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.datasource_profile(*_raw(spark, root, "evidence"))


def datatype_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.datatype_profile(*_raw(spark, root, "evidence"))


def disease_association_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.disease_association_counts(*_raw(spark, root, "associations"))


def target_association_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.target_association_counts(*_raw(spark, root, "associations", "evidence"))


def therapeutic_area_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.therapeutic_area_summary(*_raw(spark, root, "associations", "diseases"))


def association_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiles.association_score_histogram(*_raw(spark, root, "associations"))


def evidence_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.evidence_by_year(*_raw(spark, root, "evidence"))


def evidence_per_pair_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiles.evidence_per_pair_distribution(*_raw(spark, root, "evidence"))


def chromosome_association_density(spark: SparkSession, root: str) -> DataFrame:
    return profiles.chromosome_association_density(*_raw(spark, root, "targets", "associations"))


def pair_evidence_timeline(spark: SparkSession, root: str) -> DataFrame:
    return profiles.pair_evidence_timeline(*_raw(spark, root, "evidence"))


def drug_target_indications(spark: SparkSession, root: str) -> DataFrame:
    return profiles.drug_target_indications(*_raw(spark, root, "evidence"))


def genetic_best_signal(spark: SparkSession, root: str) -> DataFrame:
    return profiles.genetic_best_signal(*_raw(spark, root, "evidence"))


def datasource_scores_long(spark: SparkSession, root: str) -> DataFrame:
    return profiles.datasource_scores_long(*_raw(spark, root, "associations"))


def datatype_score_pivot(spark: SparkSession, root: str) -> DataFrame:
    return profiles.datatype_score_pivot(*_raw(spark, root, "associations"))


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    return profiles.source_agreement(*_raw(spark, root, "evidence", "associations"))


def literature_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.literature_citation_counts(*_raw(spark, root, "evidence"))


def evidence_source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return freshness.evidence_source_freshness(read_raw(spark, root, "evidence"))


def literature_target_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return approximate.co_cited_gene_pairs(*_raw(spark, root, "evidence"))


# ----------------------------------------------------------------------------- rankings

def top_targets_per_disease(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_targets_per_disease(*_raw(spark, root, "associations"))


def top_diseases_per_target(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_diseases_per_target(*_raw(spark, root, "associations"))


def association_percentile_within_disease(spark: SparkSession, root: str) -> DataFrame:
    return rankings.association_percentile_within_disease(*_raw(spark, root, "associations"))


def tractable_top_associations(spark: SparkSession, root: str) -> DataFrame:
    return rankings.tractable_top_associations(*_raw(spark, root, "associations", "targets"))


def safety_flagged_associations(spark: SparkSession, root: str) -> DataFrame:
    return rankings.safety_flagged_associations(*_raw(spark, root, "associations", "targets"))


# ----------------------------------------------------------------------------- quality

def evidence_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split evidence into a clean table and a quarantine table; return the quarantined rows."""
    out = new_run_folder(spark, "quarantine")
    evidence, targets, diseases = _raw(spark, root, "evidence", "targets", "diseases")
    checked = quality.evidence_with_reason(evidence, targets, diseases)
    # One pass over evidence: both outputs come from a single write split by the reason flag.
    split = checked.withColumn("quarantined", F.col("reason").isNotNull())
    split.write.mode("errorifexists").partitionBy("quarantined").parquet(f"{out}/evidence_checked")
    catalog.ensure_layer(spark, "checks", out)
    # Either part may be empty and have no folder, so both are read with the schema that was written.
    for name, flag in (("evidence_clean", "false"), ("evidence_quarantine", "true")):
        catalog.point_table(spark, f"checks.{name}", f"{out}/evidence_checked/quarantined={flag}", checked.schema)
    bad = spark.read.schema(split.schema).parquet(f"{out}/evidence_checked").where("quarantined")
    return bad.select("id", F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id"), "reason")


def association_score_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.association_score_checks(*_raw(spark, root, "associations"))


def unmatched_association_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_association_keys(*_raw(spark, root, "associations", "targets", "diseases"))


def orphan_evidence_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_evidence_pairs(*_raw(spark, root, "evidence", "associations"))


def association_duplicate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.association_duplicate_pairs(*_raw(spark, root, "associations"))


def delivery_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    delivery, evidence = _raw(spark, root, "evidence_delivery", "evidence")
    return quality.schema_drift(spark, delivery.schema, evidence.schema)


# ----------------------------------------------------------------------------- releases

def release_diff(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_diff(*_raw(spark, root, "associations_prev", "associations"))


def largest_score_changes(spark: SparkSession, root: str) -> DataFrame:
    return releases.largest_score_changes(*_raw(spark, root, "associations_prev", "associations"))


# ----------------------------------------------------------------------------- lookups

def target_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookup.target_lookup(*_raw(spark, root, "evidence", "targets"))


def disease_text_search(spark: SparkSession, root: str, term: str = "diabetes") -> DataFrame:
    return lookup.disease_text_search(read_raw(spark, root, "diseases"), term)


def disease_xref_map(spark: SparkSession, root: str) -> DataFrame:
    return lookup.disease_xref_map(*_raw(spark, root, "diseases"))


def obsolete_symbol_map(spark: SparkSession, root: str) -> DataFrame:
    return lookup.obsolete_symbol_map(*_raw(spark, root, "targets"))


# ----------------------------------------------------------------------------- ontology and network

def disease_depth(spark: SparkSession, root: str) -> DataFrame:
    return ontology.disease_depth(*_raw(spark, root, "diseases"))


def ontology_consistency(spark: SparkSession, root: str) -> DataFrame:
    return ontology.ontology_consistency(*_raw(spark, root, "diseases"))


def indirect_evidence_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ontology.indirect_evidence_rollup(*_raw(spark, root, "evidence", "diseases"))


def interaction_components(spark: SparkSession, root: str) -> DataFrame:
    return network.interaction_components(*_raw(spark, root, "interactions"))


def interaction_degree(spark: SparkSession, root: str) -> DataFrame:
    return network.interaction_degree(*_raw(spark, root, "interactions"))


def interaction_partner_diseases(spark: SparkSession, root: str) -> DataFrame:
    return network.interaction_partner_diseases(*_raw(spark, root, "interactions", "associations"))


def target_network_rank(spark: SparkSession, root: str) -> DataFrame:
    return network.target_network_rank(*_raw(spark, root, "interactions"))


# ----------------------------------------------------------------------------- approximate and learned

def evidence_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.evidence_score_quantiles(*_raw(spark, root, "evidence"))


def approx_targets_per_disease(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_targets_per_disease(*_raw(spark, root, "evidence"))


def similar_diseases_by_targets(spark: SparkSession, root: str) -> DataFrame:
    return approximate.similar_diseases_by_targets(*_raw(spark, root, "associations"))


def evidence_stratified_sample(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    return approximate.evidence_stratified_sample(read_raw(spark, root, "evidence"), seed=seed)


def association_score_model(spark: SparkSession, root: str) -> DataFrame:
    return approximate.association_score_model(*_raw(spark, root, "associations", "evidence"))


def predict_new_associations(spark: SparkSession, root: str) -> DataFrame:
    """Learn likely new genes per disease from the previous release and mark those that the current one added."""
    return prediction.predict_new_associations(*_raw(spark, root, "associations_prev", "associations"))


# ----------------------------------------------------------------------------- scores, variants and functions

def score_associations(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_associations(*_raw(spark, root, "evidence", "diseases"))


def association_score_history(spark: SparkSession, root: str) -> DataFrame:
    return scoring.association_score_history(read_raw(spark, root, "evidence"))


def drug_repurposing_candidates(spark: SparkSession, root: str) -> DataFrame:
    return drugs.drug_repurposing_candidates(*_raw(spark, root, "evidence", "associations"))


def genetic_support_by_phase(spark: SparkSession, root: str) -> DataFrame:
    return drugs.genetic_support_by_phase(*_raw(spark, root, "evidence", "diseases"))


def map_source_diseases(spark: SparkSession, root: str) -> DataFrame:
    return mapping.map_source_diseases(*_raw(spark, root, "evidence_unmapped", "diseases"))


def variant_nearest_genes(spark: SparkSession, root: str) -> DataFrame:
    return genome.variant_nearest_genes(*_raw(spark, root, "evidence", "targets"))


def disease_function_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return enrichment.disease_function_enrichment(*_raw(spark, root, "associations", "targets"))


# ----------------------------------------------------------------------------- evidence maintenance

def evidence_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write the deduplicated evidence as ``intermediate.evidence_dedup`` and return it."""
    out = new_run_folder(spark, "evidence-dedup")
    table = catalog.publish_table(spark, evidence_ops.evidence_dedup(read_raw(spark, root, "evidence")),
                                  "evidence_dedup", "intermediate", out)
    return spark.table(table)


def delivery_latest_version(spark: SparkSession, root: str) -> DataFrame:
    return evidence_ops.delivery_latest_version(read_raw(spark, root, "evidence_delivery"))


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame, out_root: str) -> DataFrame:
    """Merge a delivery into the merged-evidence table; only parts with a changed id are written.

    Returns the versions that were taken.  Merging the same delivery again takes none.
    """
    current = spark.table(table)
    changes = cut_lineage(evidence_ops.changed_versions(current, delivery))
    parts = [r[0] for r in changes.select(catalog.part_of("id")).distinct().collect()]
    if parts:
        merged = evidence_ops.evidence_upsert(current.where(F.col(catalog.PART).isin(parts)), changes)
        catalog.replace_parts(spark, merged.select("*", catalog.part_of("id")), table, out_root)
    return changes


def evidence_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Publish the merged-evidence table, merge the delivery into it, return the result."""
    out = new_run_folder(spark, "evidence-upsert")
    evidence, delivery = _raw(spark, root, "evidence", "evidence_delivery")
    table = catalog.publish_parts(spark, evidence_ops.evidence_table(evidence), "evidence_merged", "intermediate", out, ["id"])
    merge_delivery(spark, table, delivery, out)
    return spark.table(table).drop(catalog.PART)


def evidence_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish all versions of the evidence with the time in which each was valid."""
    every = evidence_ops.evidence_versions(*_raw(spark, root, "evidence", "evidence_delivery"))
    return spark.table(catalog.publish_table(spark, evidence_ops.evidence_history(every), "evidence_history",
                                             "intermediate", new_run_folder(spark, "evidence-history")))


def sync_delivery_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish the rows held after all rounds of delivered files, and the files that were incomplete.

    The table is replaced as a whole, so no reader and no stopped run sees a file half replaced.
    """
    out = new_run_folder(spark, "sync-files")
    files, manifest = _raw(spark, root, "delivery_files", "delivery_manifest")
    announced = cut_lineage(file_sync.announced_files(files, manifest))
    catalog.publish_table(spark, announced.where("NOT complete"), "incomplete_files", "checks", out)
    return spark.table(catalog.publish_table(spark, file_sync.held_rows(files, announced), "delivered_evidence", "intermediate", out))


def refresh_mart(spark: SparkSession, table: str, pairs: DataFrame, evidence: DataFrame, touched: DataFrame,
                 out_root: str) -> None:
    """Recompute the mart rows of ``touched`` pairs; only the parts of the mart that hold them are written."""
    touched = cut_lineage(touched.dropna())
    parts = [r[0] for r in touched.select(catalog.part_of(*PAIR)).distinct().collect()]
    if parts:
        current = spark.table(table).where(F.col(catalog.PART).isin(parts)).drop(catalog.PART)
        refreshed = marts.refresh_pairs(current, pairs, evidence, touched)
        catalog.replace_parts(spark, refreshed.select("*", catalog.part_of(*PAIR)), table, out_root)


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivery into evidence and refresh only the mart rows of touched pairs."""
    out = new_run_folder(spark, "incremental-mart")
    s = staged(spark, root)
    evidence, delivery = _raw(spark, root, "evidence", "evidence_delivery")
    merged = catalog.publish_parts(spark, evidence_ops.evidence_table(evidence), "evidence_merged", "intermediate", out, ["id"])
    pairs = marts.enrich_associations(s["associations"], s["targets"], s["diseases"])
    mart = catalog.publish_parts(spark, marts.association_mart(pairs, spark.table(merged)), "refreshed_associations",
                                 "marts", out, list(PAIR))
    changes = merge_delivery(spark, merged, delivery, out)
    refresh_mart(spark, mart, pairs, spark.table(merged), evidence_ops.touched_pairs(changes), out)
    return spark.table(mart).drop(catalog.PART)


def mart_diff(spark: SparkSession, root: str) -> DataFrame:
    """Publish the previous release's mart and the current one with the delivery's evidence; compare the two."""
    out = new_run_folder(spark, "mart-diff")
    s = staged(spark, root)
    evidence = s["evidence"].select("target_id", "disease_id", "datasource", "score", "date")
    delivered = loaders.typed_rows(read_raw(spark, root, "evidence_delivery")).select(
        F.col("targetid").alias("target_id"), F.col("diseaseid").alias("disease_id"),
        F.col("datasourceid").alias("datasource"), "score", "date")
    before = staging.stage_associations(read_raw(spark, root, "associations_prev"))
    versions = {"previous": (before, evidence), "current": (s["associations"], evidence.unionByName(delivered))}
    tables = [catalog.publish_table(
        spark, marts.mart_for_release(associations, s["targets"], s["diseases"], rows),
        f"target_disease_associations_{version}", "marts", out) for version, (associations, rows) in versions.items()]
    return releases.mart_diff(*map(spark.table, tables))


def refresh_release(spark: SparkSession, root: str) -> DataFrame:
    """Land the previous and the current release, build the mart from each in turn.

    The second build replaces the first in full; a release lacking a modelled
    dataset stops before anything is published.
    """
    out = new_run_folder(spark, "refresh")
    shared = ["targets", "diseases", "evidence", "associations"]
    landed = {"previous": release_ops.ingest_release(spark, root, "previous", f"{out}/releases", shared,
                                                     sources={"associations": "associations_prev"}).collect(),
              "current": release_ops.ingest_release(spark, root, "current", f"{out}/releases", shared).collect()}
    if failed := [(version, row.dataset) for version, rows in landed.items() for row in rows if not row.ok]:
        raise RuntimeError(f"datasets that did not land in full: {failed}")
    build_mart(spark, f"{out}/releases/previous", out, "previous")
    name = build_mart(spark, f"{out}/releases/current", out, "current")
    return spark.table(name)


# ----------------------------------------------------------------------------- sources and loaders

def ingest_release(spark: SparkSession, root: str, version: str = "release", datasets=("all",)) -> DataFrame:
    out = new_run_folder(spark, "ingest")
    return release_ops.ingest_release(spark, root, version, out, datasets)


def release_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per dataset and evidence source folder, counted where the release lies."""
    return release_ops.release_inventory(spark, root)


def evidence_by_source_folder(spark: SparkSession, root: str, sources=("chembl", "eva", "crispr")) -> DataFrame:
    return release_ops.evidence_by_source_folder(spark, root, sources)


def register_release_tables(spark: SparkSession, root: str) -> DataFrame:
    """Make a landed release readable by name: its tables, and the staging and intermediate views over them.

    Returns the registered objects with their row counts.  The views show the release registered last.
    """
    out = new_run_folder(spark, "register")
    version = out.rsplit("-", 1)[-1]
    paths = {name: path for name in DATASETS if path_exists(spark, path := dataset_path(spark, root, name))}
    database = versions.register_version(spark, version, paths, out)
    versions.show_version(spark, version, out)
    objects = [("raw", name, "table", f"{database}.{name}") for name in paths]
    objects += [(layer, name, "view", f"{layer}.{name}") for layer, name in versions.NAMES if layer != "marts"]
    counts = [spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
              .select(*[F.lit(value).alias(column) for value, column in zip((layer, name, kind, full), ("layer", "name", "kind", "object"))],
                      "row_count") for layer, name, kind, full in objects]
    return reduce(DataFrame.unionByName, counts)


def switch_release(spark: SparkSession, root: str) -> DataFrame:
    """Publish the previous and the current release, switch all names to the current one and back again.

    Returns what readers see through each name in each phase.
    """
    out = new_run_folder(spark, "switch")
    run, seen = out.rsplit("-", 1)[-1], []
    for version, associations in (("previous", "associations_prev"), ("current", "associations")):
        paths = {name: dataset_path(spark, root, associations if name == "associations" else name) for name in versions.MODELS}
        versions.build_version(spark, f"{version}_{run}", paths, out)
    for phase, version in (("published", "previous"), ("switched", "current"), ("rolled_back", "previous")):
        versions.show_version(spark, f"{version}_{run}", out)
        seen.append(cut_lineage(versions.named_rows(spark).select(F.lit(phase).alias("phase"), "layer", "name", "row_count", "avg_score")))
    return reduce(DataFrame.unionByName, seen)


def _landing(spark: SparkSession, name: str) -> tuple[str, str]:
    """A new landing table of this run (``raw.<name>_<run>``) and its folder."""
    out = new_run_folder(spark, name.replace("_", "-"))
    catalog.ensure_layer(spark, "raw", out)
    return f"raw.{name}_{out.rsplit('-', 1)[-1]}", f"{out}/{name}"


def load_typed_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivery into a typed landing table."""
    return loaders.load_typed(spark, read_raw(spark, root, "evidence_delivery"), *_landing(spark, "delivery_typed"))


def load_raw_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivery as raw values in a landing table."""
    return loaders.load_raw(spark, read_raw(spark, root, "evidence_delivery"), *_landing(spark, "delivery_raw"))


def _files(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder of a dataset's files and the pattern that they match there."""
    source = dataset_path(spark, root, name)
    if source.endswith(".parquet"):
        folder, file = source.rsplit("/", 1)
        return folder, f"{re.escape(file)}(/.*)?"
    return source, r".*\.parquet"


def load_tolerant_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Load what can be loaded of the delivery and report the outcome of its rows."""
    folder, pattern = _files(spark, root, "evidence_delivery")
    table, location = _landing(spark, "delivery_tolerant")
    return loaders.load_tolerant(spark, folder, table, location, f"{location}_report", pattern)


def load_into_named_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the delivery into an evidence table, twice: the second run finds nothing new.

    ``table`` names an existing table.  By default one is made of this run's evidence first.
    """
    name, location = _landing(spark, "evidence")
    if table is None:
        table = name
        spark.catalog.createTable(table, path=location, source="parquet", schema=read_raw(spark, root, "evidence").schema)
        read_raw(spark, root, "evidence").write.insertInto(table)
    for _ in range(2):
        loaded = loaders.load_into_table(spark, _files(spark, root, "evidence_delivery")[0], table, f"{location}_work",
                                         _files(spark, root, "evidence_delivery")[1])
    return loaded


def stage_raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land evidence and its delivery in one raw table and type the evidence fields from there."""
    landing = _landing(spark, "evidence_raw")
    for name in ("evidence", "evidence_delivery"):
        landed = loaders.load_raw(spark, read_raw(spark, root, name), *landing)
    return raw_landing.type_evidence(landed)


# ----------------------------------------------------------------------------- streaming

#: State partitions of a stream.  They are fixed for the life of its checkpoint, and each keeps a store open.
STREAM_PARTITIONS = 200


def _stream_job(spark, root, dataset, name, run):
    out = new_run_folder(spark, name)
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STREAM_PARTITIONS)
    spark = spark.newSession()  # the stream's own settings, UTC days among them
    for key, value in (*DEFAULT_CONF.items(), ("spark.sql.shuffle.partitions", str(partitions))):
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    source = dataset_path(spark, root, dataset)
    schema = spark.read.parquet(source).schema
    return run(spark, source, schema, f"{out}/table", f"{out}/checkpoint")


def streaming_evidence_summary(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "evidence", "stream-summary", streams.streaming_evidence_summary)


def streaming_evidence_dedup(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "evidence", "stream-dedup", streams.streaming_evidence_dedup)


def streaming_delivery_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "evidence_delivery", "stream-upsert", streams.streaming_delivery_upsert)


def streaming_daily_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    return _stream_job(spark, root, "evidence_delivery", "stream-daily", streams.streaming_daily_delivery_counts)
