"""Well description documents (nested JSON) to the flat geometry tables.

A drillstring document holds the bit depth and a list of components from the
bit upward; a hole document holds casings and open-hole sections.  Each file
describes one well, named by the integer before the first underscore of its
file name.  Files are read in parallel with an explicit schema; lengths stay
text because the top component's length is ``false``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DRILLSTRING_SCHEMA = (
    "name string, MDIn double, MDOut double, MDBottom double, components array<struct<name: string, "
    "isDrillPipe: boolean, OD: double, ID: double, youngModulus: double, length: string, "
    "adjustedNominalWeight: double, toolJointOD: double>>"
)
SECTION_FIELDS = "struct<name: string, bottomMD: double, ID: double, frictionCoefficient: double, isFFFixed: boolean>"
HOLE_SCHEMA = f"previousCasings array<{SECTION_FIELDS}>, openHoleSections array<{SECTION_FIELDS}>, sectionTD double"
FLUID_SCHEMA = "MWIn double, MWOut double, plasticViscosity double, yieldPoint double, isWaterBased boolean"


def _well_id() -> F.Column:
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)_", 1)
    return F.when(name != "", name).cast("bigint")


def read_surveys(spark: SparkSession, path: str) -> DataFrame:
    """One row per survey station from CSV files with the header MD, INCLINATION, AZIMUTH in any order or case."""
    lines = spark.read.text(path).select(_well_id().alias("well_id"), F.split("value", ",").alias("v"), F.col("_metadata.file_path").alias("file"))
    fields = F.transform("v", lambda x: F.upper(F.trim(x)))
    lines = lines.select("well_id", "file", fields.alias("v"))
    heads = lines.where(F.array_contains("v", "MD")).select("file", F.col("v").alias("head")).distinct()
    number = lambda name: F.try_element_at("v", F.nullif(F.array_position("head", name), F.lit(0)).cast("int")).try_cast("double")
    return lines.join(heads, "file").where(~F.array_contains("v", "MD")).select(
        "well_id", number("MD").alias("md"), number("INCLINATION").alias("inclination"), number("AZIMUTH").alias("azimuth")
    ).where(F.col("md").isNotNull())


def document_problems(spark: SparkSession, folder: str, wells: DataFrame) -> DataFrame:
    """Documents that a well lacks, or that lack a required field: ``well_id, document, problem``."""
    required = {
        "surveys": (read_surveys, ("md", "inclination", "azimuth")),
        "strings": (read_drillstrings, ("md_bottom", "outer_diameter", "inner_diameter", "nominal_weight")),
        "holes": (read_hole_sections, ("bottom_md", "friction", "is_fixed")),
        "fluids": (read_fluids, ("mw_in", "mw_out")),
    }
    out = None
    for name, (read, fields) in required.items():
        lacks = [F.when(F.count_if(F.col(f).isNull()) > 0, F.lit(f"missing field: {f}")) for f in fields]
        found = read(spark, f"{folder}/{name}").groupBy("well_id").agg(F.array_compact(F.array(*lacks)).alias("problems"))
        rows = wells.select("well_id").distinct().join(found, "well_id", "left").select(
            "well_id", F.lit(name).alias("document"), F.explode(F.coalesce("problems", F.array(F.lit("missing document")))).alias("problem")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def read_drillstrings(spark: SparkSession, path: str) -> DataFrame:
    """One row per component: the columns of the ``string_parts`` table."""
    docs = spark.read.schema(DRILLSTRING_SCHEMA).option("multiLine", "true").json(path)
    d = docs.select(_well_id().alias("well_id"), "MDBottom", F.posexplode("components").alias("position", "c"))
    return d.select(
        "well_id", F.col("position").cast("int"), F.col("c.name").alias("name"),
        F.col("c.isDrillPipe").alias("is_drill_pipe"), F.col("c.OD").alias("outer_diameter"),
        F.col("c.ID").alias("inner_diameter"), F.col("c.youngModulus").alias("young_modulus"),
        F.col("c.length").alias("length_raw"), F.col("c.adjustedNominalWeight").alias("nominal_weight"),
        F.col("c.toolJointOD").alias("tool_joint_od"), F.col("MDBottom").alias("md_bottom"),
    )


def read_hole_sections(spark: SparkSession, path: str) -> DataFrame:
    """One row per section, casings first: the columns of the ``hole_sections`` table."""
    docs = spark.read.schema(HOLE_SCHEMA).option("multiLine", "true").json(path)
    tagged = docs.select(
        _well_id().alias("well_id"), "sectionTD",
        F.concat(
            F.transform(F.coalesce("previousCasings", F.array()), lambda s: F.struct(F.lit("casing").alias("kind"), s.alias("s"))),
            F.transform(F.coalesce("openHoleSections", F.array()), lambda s: F.struct(F.lit("open_hole").alias("kind"), s.alias("s"))),
        ).alias("_all"),
    )
    d = tagged.select("well_id", "sectionTD", F.posexplode("_all").alias("position", "x"))
    return d.select(
        "well_id", F.col("position").cast("int"), F.col("x.kind").alias("kind"), F.col("x.s.name").alias("name"),
        F.col("x.s.bottomMD").alias("bottom_md"), F.col("x.s.ID").alias("inner_diameter"),
        F.col("x.s.frictionCoefficient").alias("friction"), F.col("x.s.isFFFixed").alias("is_fixed"),
        F.col("sectionTD").alias("section_td"),
    )


def read_fluids(spark: SparkSession, path: str) -> DataFrame:
    """One row per fluid document: ``well_id`` and the mud properties as in the ``wells`` table."""
    docs = spark.read.schema(FLUID_SCHEMA).option("multiLine", "true").json(path)
    return docs.select(
        _well_id().alias("well_id"), F.col("MWIn").alias("mw_in"), F.col("MWOut").alias("mw_out"),
        F.col("plasticViscosity").alias("plastic_viscosity"), F.col("yieldPoint").alias("yield_point"),
        F.col("isWaterBased").alias("is_water_based"),
    )
