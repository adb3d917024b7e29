"""Drug programmes: new uses for known drugs, and what genetic support is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixmart.operators.meetings import new_pairs
from helixmart.plans.scoring import reached_diseases
from helixmart.session import cut_lineage


def drug_repurposing_candidates(evidence: DataFrame, associations: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Diseases that a drug isn't known for, but that are strongly associated with a gene it acts on.

    ``target_ids`` lists these genes, ``best_score`` is their highest score for the disease.
    """
    drugs = evidence.where(F.col("drugId").isNotNull())
    phases = drugs.groupBy("drugId").agg(F.max("clinicalPhase").alias("phase"))
    drug = F.struct("drugId", "phase").alias("a")
    acts = drugs.select("drugId", F.col("targetId").alias("via")).dropna().distinct().join(phases, "drugId").select("via", drug)
    known = drugs.select("drugId", F.col("diseaseId").alias("b")).dropna().distinct().join(phases, "drugId").select(drug, "b")
    strong = (associations.where(F.col("overallScore") > min_score)
              .groupBy(F.col("target.id").alias("via"), F.col("disease.id").alias("b"))
              .agg(F.max("overallScore").alias("score")).dropna())
    return (new_pairs(cut_lineage(acts), cut_lineage(strong), known, F.array_sort(F.collect_set("via")).alias("target_ids"), F.max("score").alias("best_score"))
            .select(F.col("a.drugId").alias("drug_id"), F.col("b").alias("disease_id"), "target_ids", "best_score", F.col("a.phase").alias("max_phase")))


def genetic_support_by_phase(evidence: DataFrame, diseases: DataFrame) -> DataFrame:
    """For each phase: how many programmes got there and beyond it, with and without genetic support.

    A programme is supported if genetic evidence links its gene to its disease or to a kind of it.
    ``relative_success`` divides the shares that advanced.
    """
    key = [F.col("drugId").alias("drug_id"), F.col("targetId").alias("target_id"), F.col("diseaseId").alias("disease_id")]
    programmes = evidence.select(*key, F.col("clinicalPhase").alias("phase")).dropna().groupBy(
        "drug_id", "target_id", "disease_id").agg(F.max("phase").alias("phase"))
    genetic = evidence.where("datatypeId = 'genetic_association'").select(*key[1:]).dropna().distinct()
    above = F.coalesce("above", F.array().cast("array<string>"))
    supported = (genetic.join(reached_diseases(diseases), "disease_id", "left")
                 .select("target_id", F.explode(F.concat(F.array("disease_id"), above)).alias("disease_id")).distinct())
    reached = (programmes.join(supported.withColumn("supported", F.lit(1)), ["target_id", "disease_id"], "left")
               .groupBy("phase").agg(F.count(F.lit(1)).alias("n"), F.count("supported").alias("s")))
    later = Window.orderBy(F.desc("phase"))  # one row for each phase
    beyond = later.rowsBetween(Window.unboundedPreceding, -1)
    counts = reached.select(
        "phase", F.sum("n").over(later).alias("programmes"), F.sum("s").over(later).alias("supported"),
        F.coalesce(F.sum("n").over(beyond), F.lit(0)).alias("advanced"),
        F.coalesce(F.sum("s").over(beyond), F.lit(0)).alias("supported_advanced"))
    others, others_advanced = F.col("programmes") - F.col("supported"), F.col("advanced") - F.col("supported_advanced")
    return counts.withColumn("relative_success", F.when((F.col("supported") > 0) & (others_advanced > 0),
                             (F.col("supported_advanced") / F.col("supported")) / (others_advanced / others)))
