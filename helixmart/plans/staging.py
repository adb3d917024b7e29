"""Staging layer: raw release rows typed under fixed names.

Each function takes the raw DataFrame of one dataset and returns one row per
input row (no filtering, no deduplication) with snake_case names and declared
types.  Fields are resolved exactly in case; a field missing from the files
becomes a typed NULL.  ``raw_data`` keeps the whole source row as a variant so
that unmodelled fields stay available; because it is an ordinary column it is
pruned away by Catalyst whenever a later step does not read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from helixmart.functions.fields import extract_field, keep_raw_row, run_time

STRING_LIST = "array<string>"
ID_SCORE_LIST = "array<struct<id:string,score:double>>"

# (output name, source field, declared type) for each staging model.
TARGET_FIELDS = [
    ("id", "id", "string"),
    ("approved_name", "approvedName", "string"),
    ("approved_symbol", "approvedSymbol", "string"),
    ("biotype", "biotype", "string"),
    ("genomic_location", "genomicLocation", "struct<chromosome:string,start:bigint,end:bigint,strand:int>"),
    ("protein_annotations", "proteinAnnotations", "struct<id:string,functions:array<string>>"),
    ("tractability", "tractability", "array<struct<modality:string,id:string,value:boolean>>"),
    ("safety_liabilities", "safetyLiabilities", "array<struct<event:string,datasource:string>>"),
    ("chemical_probes", "chemicalProbes", "array<struct<id:string,control:string>>"),
    ("hallmarks", "hallmarks", "array<struct<label:string,description:string>>"),
    ("synonyms", "synonyms", STRING_LIST),
    ("obsolete_names", "obsoleteNames", STRING_LIST),
    ("obsolete_symbols", "obsoleteSymbols", STRING_LIST),
]

DISEASE_FIELDS = [
    ("id", "id", "string"),
    ("name", "name", "string"),
    ("description", "description", "string"),
    ("therapeutic_areas", "therapeuticAreas", STRING_LIST),
    ("db_xrefs", "dbXRefs", STRING_LIST),
    ("synonyms", "synonyms", STRING_LIST),
    ("ancestors", "ancestors", STRING_LIST),
    ("descendants", "descendants", STRING_LIST),
    ("children", "children", STRING_LIST),
    ("parents", "parents", STRING_LIST),
]

EVIDENCE_FIELDS = [
    ("target_id", "targetId", "string"),
    ("disease_id", "diseaseId", "string"),
    ("datasource", "datasourceId", "string"),
    ("datatype", "datatypeId", "string"),
    ("score", "score", "double"),
    ("literature", "literature", STRING_LIST),
    ("evidence_level", "evidenceLevel", "string"),
    ("resource_score", "resourceScore", "double"),
    ("date", "date", "date"),
]

ASSOCIATION_FIELDS = [
    ("target_id", "target.id", "string"),
    ("disease_id", "disease.id", "string"),
    ("datasource_scores", "datasourceScores", ID_SCORE_LIST),
    ("scores_by_datatype", "scoresByDatatype", ID_SCORE_LIST),
    ("scores_by_datasource", "scoresByDataSource", ID_SCORE_LIST),
    ("score_overall", "overallScore", "double"),
    ("score_direct", "directScore", "double"),
    ("score_indirect", "indirectScore", "double"),
]

# The folder column of split evidence is not part of the delivered row.
EVIDENCE_FOLDER_COLUMN = "sourceId"


def _stage(raw: DataFrame, fields, loaded_at=None, raw_exclude=()) -> DataFrame:
    schema = raw.schema
    cols = [extract_field(raw, source, dtype, schema=schema).alias(name) for name, source, dtype in fields]
    cols.append(keep_raw_row(raw, raw_exclude, schema).alias("raw_data"))
    cols.append(run_time(loaded_at).alias("loaded_at"))
    return raw.select(*cols)


def stage_targets(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Typed gene records: ids, names, nested annotations and symbol lists."""
    return _stage(raw, TARGET_FIELDS, loaded_at)


def stage_diseases(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Typed disease records: names, therapeutic areas and ontology links."""
    return _stage(raw, DISEASE_FIELDS, loaded_at)


def stage_evidence(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Typed evidence rows; ``datasource`` comes from the row, not the folder."""
    return _stage(raw, EVIDENCE_FIELDS, loaded_at, raw_exclude=(EVIDENCE_FOLDER_COLUMN,))


def stage_associations(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Association rows with the nested gene and disease ids flattened."""
    return _stage(raw, ASSOCIATION_FIELDS, loaded_at)


def typed(raw: DataFrame, fields) -> DataFrame:
    """The typed columns of a staging model without raw_data and loaded_at."""
    schema = raw.schema
    return raw.select(*[extract_field(raw, source, dtype, schema=schema).alias(name)
                        for name, source, dtype in fields])
