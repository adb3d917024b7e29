"""Release versions side by side, and lasting names that show one of them.

Each version has a database of its own with its tables and its mart, which is
stored once.  Readers use names in the layers ``staging``, ``intermediate`` and
``marts``.  These are views, kept by the catalog, that are defined over the
version on show: switching to another version, or back, only replaces the views.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helixmart.functions.fields import field_type
from helixmart.plans import marts, staging
from helixmart.sources import catalog

MODELS = {"targets": staging.TARGET_FIELDS, "diseases": staging.DISEASE_FIELDS, "evidence": staging.EVIDENCE_FIELDS,
          "associations": staging.ASSOCIATION_FIELDS}

ENRICHED_ASSOCIATIONS = """
SELECT a.target_id, a.disease_id, t.approved_name AS target_name, t.approved_symbol AS target_symbol, t.biotype,
       d.name AS disease_name, d.description AS disease_description, d.therapeutic_areas,
       a.score_overall AS association_score, a.score_direct, a.score_indirect, a.datasource_scores,
       current_timestamp() AS processed_at
FROM staging.associations a LEFT JOIN staging.targets t ON t.id = a.target_id LEFT JOIN staging.diseases d ON d.id = a.disease_id
"""

#: The names that readers use, in the order in which a switch replaces them.
NAMES = [*(("staging", name) for name in MODELS), ("intermediate", "enriched_associations"), ("marts", "association_mart")]


def _database(version: str) -> str:
    return "release_" + re.sub(r"\W", "_", version)


def _quoted(path: str) -> str:
    return ".".join(f"`{part}`" for part in path.split("."))


def typed_field(schema: T.StructType, path: str, dtype: str) -> str:
    """SQL for the field at ``path`` as ``dtype``, by the rules of the staging models."""
    found, target, name = field_type(schema, path), T._parse_datatype_string(dtype), _quoted(path)
    if found is None:
        return f"CAST(NULL AS {dtype})"
    if found.simpleString() == dtype:
        return name
    nested = isinstance(found, (T.StructType, T.ArrayType, T.MapType))
    if isinstance(target, T.StringType) and nested:
        return f"to_json({name})"
    if isinstance(target, T.ArrayType) and not isinstance(found, T.ArrayType):
        text = isinstance(target.elementType, T.StringType) and nested
        element = f"to_json({name})" if text else f"CAST({name} AS {target.elementType.simpleString()})"
        return f"CASE WHEN {name} IS NOT NULL THEN array({element}) END"
    return f"CAST({name} AS {dtype})"


def staging_sql(table: str, schema: T.StructType, fields) -> str:
    """The staging model of a raw table as SQL: typed fields, the whole row as a variant and the time."""
    kept = [_quoted(f.name) for f in schema.fields if f.name != staging.EVIDENCE_FOLDER_COLUMN or fields is not staging.EVIDENCE_FIELDS]
    columns = ", ".join(f"{typed_field(schema, path, dtype)} AS `{name}`" for name, path, dtype in fields)
    return (f"SELECT {columns}, to_variant_object(struct({', '.join(kept)})) AS raw_data, current_timestamp() AS loaded_at "
            f"FROM {table}")


def register_version(spark: SparkSession, version: str, paths: dict[str, str], root: str) -> str:
    """Make the datasets of a version (name: path) tables of its own database; returns the database."""
    database = _database(version)
    catalog.ensure_layer(spark, database, root)
    for name, path in paths.items():
        catalog.external_table(spark, f"{database}.{name}", path, partitioned=name == "evidence" and not path.endswith(".parquet"))
    return database


def build_version(spark: SparkSession, version: str, paths: dict[str, str], root: str) -> None:
    """Register a version and store its mart, unless it has one."""
    database = register_version(spark, version, paths, root)
    if not spark.catalog.tableExists(f"{database}.association_mart"):
        raw = {name: spark.table(f"{database}.{name}") for name in MODELS}
        mart = marts.mart_for_release(staging.stage_associations(raw["associations"]), staging.stage_targets(raw["targets"]),
                                      staging.stage_diseases(raw["diseases"]), staging.stage_evidence(raw["evidence"]))
        catalog.publish_table(spark, mart, "association_mart", database, root)


def show_version(spark: SparkSession, version: str, root: str) -> None:
    """Let all names show a registered version; no data is read or written.

    Each name changes at once, the mart last.  Without a stored mart, its name keeps showing the one before.
    """
    database = _database(version)
    queries = {("staging", name): staging_sql(f"{database}.{name}", spark.table(f"{database}.{name}").schema, fields)
               for name, fields in MODELS.items()}
    queries["intermediate", "enriched_associations"] = ENRICHED_ASSOCIATIONS
    if spark.catalog.tableExists(f"{database}.association_mart"):
        queries["marts", "association_mart"] = f"SELECT * FROM {database}.association_mart"
    for (layer, name), query in queries.items():
        catalog.ensure_layer(spark, layer, root)
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")


def named_rows(spark: SparkSession) -> DataFrame:
    """For each name: its rows and the mean score of what it shows (null where it has none)."""
    scores = {"evidence": "score", "associations": "score_overall", "enriched_associations": "association_score",
              "association_mart": "association_score"}
    found = None
    for layer, name in NAMES:
        # Rounded, so that the order in which tasks sum up scores can't show.
        score = F.round(F.avg(scores[name]), 12) if name in scores else F.lit(None).cast("double")
        row = spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count"), score.alias("avg_score")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count", "avg_score")
        found = row if found is None else found.unionByName(row)
    return found
