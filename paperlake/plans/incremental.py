"""Incremental load: merge newly landed batches into existing curated tables.

The merge touches only what the new rows can change.  Its state, besides the
five curated tables, is one row per source id (that id's latest landed record
and the DOI key of its latest row that had one), the named author slots and
the resolved-reference inputs.  From the source ids in the new rows it finds
the deduplication keys they leave or join, re-picks the survivor of just those
keys, and replaces the affected works, author slots, authors, venues and
citations.  The result equals a full rebuild over all rows, and merging the
same rows twice changes nothing (their landings are no newer the second time).

The tables are bucketed by their keys. A merge writes the buckets in which rows
change and leaves the files of all others as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.functions.columns import doi_key, name_key
from paperlake.operators import etl
from paperlake.schemas import NORMALIZED
from paperlake.session import stored
from paperlake.sources.bucketed import read_bucketed, update_bucketed

#: Tables of the state and the key that each is bucketed by. What the others follow from is updated last,
#: so that a merge that was stopped can be repeated.
STATE_KEYS = {
    "works": "work_id", "slots": "work_id", "authors": "author_id", "venues": "venue_id", "citations": "citing_work_id",
    "source_rows": "source_id",
}


@dataclass
class State:
    source_rows: DataFrame
    works: DataFrame
    slots: DataFrame
    authors: DataFrame
    venues: DataFrame
    citations: DataFrame

    def curated(self) -> dict[str, DataFrame]:
        return {
            "works": self.works,
            "authors": self.authors,
            "work_authors": self.slots.select("work_id", "author_id", "position"),
            "venues": self.venues,
            "citations": self.citations,
        }


def _group_key() -> F.Column:
    return F.when(F.col("dkey").isNotNull(), F.concat(F.lit("doi:"), F.col("dkey"))).otherwise(
        F.concat(F.lit("id:"), F.col("source_id"))
    )


def source_rows(unified: DataFrame) -> DataFrame:
    """One row per source id: its latest record, plus the DOI key of its latest row that has one."""
    k = doi_key("doi")
    by_sid = Window.partitionBy("source_id")
    latest = Window.partitionBy("source_id").orderBy(F.col("_ingested_at").desc_nulls_last(), *etl.row_tiebreak())
    keyed = unified.withColumns({
        "dkey": F.max_by(k, F.when(k.isNotNull(), F.struct("_ingested_at", k))).over(by_sid),
        "dkey_at": F.max(F.when(k.isNotNull(), F.col("_ingested_at"))).over(by_sid),
        "_r": F.row_number().over(latest),
    })
    return keyed.where("_r = 1").drop("_r")


def _survivors(rows: DataFrame) -> DataFrame:
    """Per group key the surviving record: OpenAlex first, latest landing, smallest source id."""
    w = Window.partitionBy("gkey").orderBy(
        (F.col("source") == "openalex").desc_nulls_last(), F.col("_ingested_at").desc_nulls_last(), F.col("source_id")
    )
    return rows.withColumn("gkey", _group_key()).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _records(rows: DataFrame) -> DataFrame:
    return rows.select("work_id", *[f.name for f in NORMALIZED.fields])


def _resolve(refs: DataFrame, survivors: DataFrame) -> DataFrame:
    """Edges from (citing_work_id, ref) rows to the survivors whose source id the reference names."""
    cand = refs.select(
        "citing_work_id", F.explode(F.array(F.col("ref"), F.concat(F.lit("openalex:"), F.col("ref")))).alias("sid")
    )
    ids = survivors.select(F.col("source_id").alias("sid"), F.col("work_id").alias("cited_work_id"))
    return cand.join(ids, "sid").select("citing_work_id", "cited_work_id")


def _refs(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("work_id").alias("citing_work_id"), F.explode(F.array_distinct("referenced_works")).alias("ref")
    ).where(F.col("ref").isNotNull())


def initial_state(raw: dict[str, DataFrame]) -> State:
    """The state of a full build over ``raw``."""
    rows = stored(source_rows(etl.unify_sources(raw)))
    survivors = stored(_records(_survivors(rows)))
    works = etl.build_works(survivors)
    return State(
        source_rows=rows,
        works=works,
        slots=etl.author_slots(survivors),
        authors=etl.build_authors(survivors),
        venues=etl.build_venues(works),
        citations=etl.build_citations(survivors),
    )


@dataclass
class Change:
    """New rows of a table, and the keys whose earlier rows they replace."""

    removed: DataFrame
    added: DataFrame


def changes(state: State, new_raw: dict[str, DataFrame]) -> dict[str, Change]:
    """What newly landed records change in each table of ``state``; only affected keys are recomputed."""
    new_rows = source_rows(etl.unify_sources(new_raw))
    old = state.source_rows
    touched = new_rows.select("source_id").distinct()
    both = old.join(touched, "source_id", "left_semi").unionByName(new_rows)
    latest = Window.partitionBy("source_id").orderBy(F.col("_ingested_at").desc_nulls_last(), *etl.row_tiebreak())
    by_sid = Window.partitionBy("source_id")
    merged = both.withColumns({
        "dkey": F.max_by("dkey", F.when(F.col("dkey").isNotNull(), F.struct("dkey_at", "dkey"))).over(by_sid),
        "dkey_at": F.max("dkey_at").over(by_sid),
        "_r": F.row_number().over(latest),
    }).where("_r = 1").drop("_r")
    merged = stored(merged)
    rows = old.join(touched, "source_id", "left_anti").unionByName(merged)

    old_keys = old.join(touched, "source_id", "left_semi").select(_group_key().alias("gkey"))
    new_keys = merged.select(_group_key().alias("gkey"))
    affected = old_keys.unionByName(new_keys).distinct()
    added = stored(_records(_survivors(rows.withColumn("gkey", _group_key()).join(affected, "gkey", "left_semi").drop("gkey"))))
    old_gkeys = old.select("source_id", _group_key().alias("gkey"))
    removed_ids = stored(
        state.works.select("work_id", "source_id")
        .join(old_gkeys, "source_id")
        .join(affected, "gkey", "left_semi")
        .select("work_id")
        .distinct()
    )

    works = state.works.join(removed_ids, "work_id", "left_anti").unionByName(etl.build_works(added))

    new_slots = etl.author_slots(added)
    slots = state.slots.join(removed_ids, "work_id", "left_anti").unionByName(new_slots)
    touched_authors = stored(
        state.slots.join(removed_ids, "work_id", "left_semi").select("author_id")
        .unionByName(new_slots.select("author_id"))
        .distinct()
    )
    best = F.min_by(
        F.struct("name", "affiliation"), F.struct(F.col("affiliation").isNull(), F.col("name"), F.col("affiliation"))
    )
    redone_authors = (
        slots.join(touched_authors, "author_id", "left_semi").groupBy("author_id").agg(best.alias("a"))
        .select("author_id", "a.name", "a.affiliation")
    )

    touched_venues = (
        state.works.join(removed_ids, "work_id", "left_semi").select("venue_id")
        .unionByName(added.select(F.when(F.col("venue_name").isNotNull(), name_key("venue_name")).alias("venue_id")))
        .where(F.col("venue_id").isNotNull())
        .distinct()
    )
    redone_venues = etl.build_venues(works.join(touched_venues, "venue_id", "left_semi"))

    survivors = works.select("work_id", "source_id")
    added_ids = added.select("work_id")
    from_added = _resolve(_refs(added), survivors)
    unchanged_refs = _refs(
        state.source_rows.join(state.works.select("work_id"), "work_id", "left_semi")
        .join(removed_ids, "work_id", "left_anti")
    )
    to_added = _resolve(unchanged_refs, added.select("work_id", "source_id")).join(
        added_ids.withColumnRenamed("work_id", "citing_work_id"), "citing_work_id", "left_anti"
    )
    # Citations are replaced per citing work: of works that go, and of works that cite one that goes or comes.
    cited = removed_ids.withColumnRenamed("work_id", "cited_work_id")
    into_removed = state.citations.join(cited, "cited_work_id", "left_semi").select("citing_work_id")
    citing = removed_ids.withColumnRenamed("work_id", "citing_work_id")
    redone = into_removed.unionByName(to_added.select("citing_work_id")).distinct()
    kept = (
        state.citations.join(redone, "citing_work_id", "left_semi").join(citing, "citing_work_id", "left_anti")
        .join(cited, "cited_work_id", "left_anti").select("citing_work_id", "cited_work_id")
    )
    return {
        "works": Change(removed_ids, etl.build_works(added)),
        "slots": Change(removed_ids, new_slots),
        "authors": Change(touched_authors, redone_authors),
        "venues": Change(touched_venues, redone_venues),
        "citations": Change(citing.unionByName(redone), kept.unionByName(from_added).unionByName(to_added).distinct()),
        "source_rows": Change(touched, merged),
    }


def merge(state: State, new_raw: dict[str, DataFrame]) -> State:
    """``state`` with newly landed records merged in."""
    return State(**{
        name: getattr(state, name).join(change.removed.distinct(), STATE_KEYS[name], "left_anti").unionByName(change.added)
        for name, change in changes(state, new_raw).items()
    })


def merge_stored(spark: SparkSession, path: str, new_raw: dict[str, DataFrame]) -> dict[str, list[int]]:
    """Merge newly landed records into the stored state; returns the buckets written per table."""
    due = changes(read_state(spark, path), new_raw)
    return {name: update_bucketed(due[name].added, f"{path}/{name}", key, due[name].removed) for name, key in STATE_KEYS.items()}


def write_state(state: State, out: str) -> None:
    """Write a state to a new folder."""
    for name, key in STATE_KEYS.items():
        update_bucketed(getattr(state, name), f"{out}/{name}", key)


def read_state(spark: SparkSession, path: str) -> State:
    return State(**{name: read_bucketed(spark, f"{path}/{name}") for name in STATE_KEYS})
