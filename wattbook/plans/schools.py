"""Linking plan sites to their schools in the directory, also where a site's code is wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.functions import numeric_code
from wattbook.operators.relational import phase

#: Leading characters that a school's code has in common with its agency's.
AGENCY_CHARACTERS = 7
#: Names match if at most one in so many characters of the longer one differs.
CHARACTERS_PER_EDIT = 5


def plain_name(name: str) -> Column:
    """A name in lower case without edge spaces and with single spaces inside; NULL if blank."""
    text = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(text != "", text)


def site_school_matches(tables) -> DataFrame:
    """``siid, cds_code, matched_by, distance`` for every plan site.

    A site's school is the one with its code, read as a number. Where there is none, it is the school
    of the same agency whose name takes the fewest edits, if these are few for the name's length.
    Distinct names are compared once per agency, so a name that recurs in many plans costs no more
    than one that does not.
    """
    sites = phase(tables["site_information"], "general").select(
        "siid", "ssid", numeric_code("schoolsitecdscode").alias("code"), plain_name("schoolsitename").alias("site_name")).distinct()
    agencies = phase(tables["site_summaries"], "general").groupBy("ssid").agg(F.min("leacdscode").alias("leacdscode"))
    schools = tables["school_directory"].where("kind = 'School'").select("cds_code", "name")

    by_code = schools.groupBy(numeric_code("cds_code").alias("code")).agg(F.min("cds_code").alias("coded"))
    placed = sites.join(by_code, "code", "left").join(agencies, "ssid", "left").withColumn("agency", F.when(
        F.length("leacdscode") >= AGENCY_CHARACTERS, F.left("leacdscode", F.lit(AGENCY_CHARACTERS))))

    wanted = placed.where("coded IS NULL").select("agency", "site_name").dropna().distinct()
    named = schools.select(F.left("cds_code", F.lit(AGENCY_CHARACTERS)).alias("agency"), "cds_code", plain_name("name").alias("name")).dropna()
    longest = F.greatest(F.length("site_name"), F.length("name"))
    # Names whose lengths differ too much need no comparison.
    near = wanted.join(named, "agency").where(CHARACTERS_PER_EDIT * F.abs(F.length("site_name") - F.length("name")) <= longest)
    edits = near.withColumn("distance", F.levenshtein("site_name", "name")).where(CHARACTERS_PER_EDIT * F.col("distance") <= longest)
    best = edits.groupBy("agency", "site_name").agg(F.min(F.struct("distance", "cds_code")).alias("best"))

    found = placed.join(best, ["agency", "site_name"], "left")
    by_name = F.col("coded").isNull() & F.col("best").isNotNull()
    return found.select(
        "siid", F.coalesce("coded", "best.cds_code").alias("cds_code"),
        F.when(F.col("coded").isNotNull(), "code").when(by_name, "name").otherwise("none").alias("matched_by"),
        F.when(by_name, F.col("best.distance")).alias("distance"))
