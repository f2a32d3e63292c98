"""People behind the author names: disambiguation by ORCID, and who writes with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.columns import blank_to_null
from paperlake.operators.etl import author_slots, build_authors
from paperlake.operators.topk import top_k_per_group
from paperlake.session import stored


def person_slots(deduped: DataFrame) -> DataFrame:
    """The person behind every author slot: ``person_id``, ``orcid``, ``author_id``, ``work_id``.

    ``deduped`` holds deduplicated records with ``orcids``. An author slot with an ORCID belongs to
    that person. One without belongs to them too if its author id shows exactly one ORCID in the
    whole corpus, and otherwise to the person known by that name alone.
    """
    orcid = blank_to_null(F.upper(F.trim(F.substring_index(F.get("orcids", F.col("position")), "/", -1))))
    slots = author_slots(deduped, "orcids").select("work_id", "author_id", orcid.alias("orcid"))
    single = slots.groupBy("author_id").agg(F.min("orcid").alias("only"), F.max("orcid").alias("_last")).where("only = _last").select("author_id", "only")
    owner = F.coalesce("orcid", "only")
    person = F.coalesce(F.concat(F.lit("orcid:"), owner), F.concat(F.lit("name:"), F.col("author_id")))
    return slots.join(single, "author_id", "left").select(person.alias("person_id"), owner.alias("orcid"), "author_id", "work_id")


def resolve_authors(deduped: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """One row per person (see ``person_slots``), with the author ids they go by, their papers and citations."""
    owned = person_slots(deduped)
    names = owned.groupBy("person_id").agg(F.min("orcid").alias("orcid"), F.array_sort(F.collect_set("author_id")).alias("author_ids"))
    totals = (
        owned.select("person_id", "work_id").distinct().join(citation_counts, "work_id")
        .groupBy("person_id").agg(F.count("*").alias("paper_count"), F.sum("citation_count").alias("total_citations"))
    )
    return names.join(totals, "person_id").select("person_id", "orcid", "author_ids", "paper_count", "total_citations")


def h_index(cited: DataFrame) -> DataFrame:
    """Per person of ``cited`` (``person_id``, ``citation_count``, a row per work): the largest h with h works cited h times or more.

    Works are counted by their citations first, so a person has one row for each different count.
    """
    most_first = Window.partitionBy("person_id").orderBy(F.col("citation_count").desc())
    counted = cited.groupBy("person_id", "citation_count").agg(F.count("*").alias("n"))
    reached = counted.select("person_id", F.least("citation_count", F.sum("n").over(most_first)).alias("h"))
    return reached.groupBy("person_id").agg(F.max("h").alias("h_index"))


def author_profiles(deduped: DataFrame, citation_counts: DataFrame, fields: int = 5) -> DataFrame:
    """One row per person: name, works, citations, h-index, first and last year, commonest fields and number of co-authors.

    The name is that of the person's first author id. Ties between fields go to the first by code
    points. Persons without dated works have no years, and those without fields an empty list.
    """
    slots = stored(person_slots(deduped))
    names = slots.select("person_id", "author_id").distinct().join(build_authors(deduped), "author_id").groupBy("person_id").agg(F.min_by("name", "author_id").alias("name"))
    written = stored(slots.select("person_id", "work_id").distinct())
    works = stored(written.join(deduped.select("work_id", "year", "primary_field"), "work_id").join(citation_counts, "work_id"))
    totals = works.groupBy("person_id").agg(
        F.count("*").alias("paper_count"), F.sum("citation_count").alias("total_citations"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    common = works.where("primary_field is not null").groupBy("person_id", "primary_field").agg(F.count("*").alias("n"))
    best = top_k_per_group(common, ["person_id"], [F.col("n").desc(), F.col("primary_field").asc()], fields)
    listed = best.groupBy("person_id").agg(F.array_sort(F.collect_list(F.struct("rank", "primary_field")))["primary_field"].alias("top_fields"))
    met = written.join(written.withColumnRenamed("person_id", "other"), "work_id").where("person_id <> other").select("person_id", "other").distinct()
    return (
        names.join(totals, "person_id").join(h_index(works), "person_id").join(listed, "person_id", "left")
        .join(met.groupBy("person_id").agg(F.count("*").alias("coauthors")), "person_id", "left")
        .select(
            "person_id", "name", "paper_count", "total_citations", "h_index", "first_year", "last_year",
            F.coalesce("top_fields", F.array().cast("array<string>")).alias("top_fields"), F.coalesce("coauthors", F.lit(0)).cast("long").alias("coauthors"),
        )
    )


def collaboration_network(works: DataFrame, work_authors: DataFrame) -> DataFrame:
    """Every pair of authors with joint works: how many, and the first and last year of them.

    Works of hundreds of authors count in full. Pairs are counted map-side before they are shuffled.
    """
    listed = work_authors.select("work_id", "author_id").distinct()
    pairs = listed.withColumnRenamed("author_id", "author_a").join(listed.withColumnRenamed("author_id", "author_b"), "work_id").where("author_a < author_b")
    return (
        pairs.join(works.select("work_id", "year"), "work_id")
        .groupBy("author_a", "author_b")
        .agg(F.count("*").alias("papers"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
