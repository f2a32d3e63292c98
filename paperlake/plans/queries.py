"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder that holds the landed tables
(``{root}/{table}.parquet``) and returns a DataFrame.  They wire the operators
together with their documented default parameters; the operators themselves
take and return DataFrames and can be composed differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import etl, graph, people, selection
from paperlake.plans.etl_job import Curated, curate, refresh, run_etl
from paperlake.session import scratch_path, shared_dir, stored
from paperlake.sources.records import read_all_records, read_records, read_table, table_pattern


def corpus(spark: SparkSession, root: str) -> Curated:
    """Curated tables computed from the record tables under ``root``."""
    return curate(read_all_records(spark, root))


def metrics_of(curated: Curated, communities: bool = True) -> DataFrame:
    """The metrics table; ``communities=False`` skips label propagation for rank-only consumers."""
    edges = graph.valid_edges(curated.citations, curated.works)
    return graph.work_metrics(curated.works, edges, communities=communities)


# Normalisation and entity resolution -------------------------------------------------

def normalize_arxiv(spark: SparkSession, root: str) -> DataFrame:
    return etl.normalize_arxiv(read_records(spark, root, "arxiv"))


def normalize_pubmed(spark: SparkSession, root: str) -> DataFrame:
    return etl.normalize_pubmed(read_records(spark, root, "pubmed"))


def normalize_openalex(spark: SparkSession, root: str) -> DataFrame:
    return etl.normalize_openalex(read_records(spark, root, "openalex"))


def unify_works(spark: SparkSession, root: str) -> DataFrame:
    return etl.unify_sources(read_all_records(spark, root))


def dedup_works(spark: SparkSession, root: str) -> DataFrame:
    return etl.dedup_works(etl.unify_sources(read_all_records(spark, root)))


def build_works(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).works


def build_work_authors(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).work_authors


def build_authors(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).authors


def build_venues(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).venues


def build_citations(spark: SparkSession, root: str) -> DataFrame:
    return corpus(spark, root).citations


def work_links(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return etl.work_links(c.deduped)


def etl_curated_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole ETL job into a fresh folder below the shared folder; return works."""
    out = scratch_path(spark, "curated")
    return run_etl(spark, read_all_records(spark, root), out)["works"]


# Citation graph ----------------------------------------------------------------------

def valid_edges(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.valid_edges(c.citations, c.works)


def citation_counts(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.citation_counts(graph.valid_edges(c.citations, c.works), c.works)


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.pagerank(c.works, graph.valid_edges(c.citations, c.works))


def label_propagation(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.label_propagation(c.works, graph.valid_edges(c.citations, c.works))


def work_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table, written once under the shared folder and read back."""
    m = metrics_of(corpus(spark, root))
    out = scratch_path(spark, "metrics")
    m.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _graph_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_requests")


def lookup_works(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.lookup_works(c.works, metrics_of(c), graph.graph_request_ids(_graph_requests(spark, root)))


def _quarantine(spark: SparkSession, rejected: DataFrame, name: str) -> None:
    """Write rejected input rows to a fresh folder below the shared folder."""
    rejected.write.mode("overwrite").parquet(scratch_path(spark, f"quarantine-{name}"))


def citation_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    edges = graph.valid_edges(c.citations, c.works)
    requests = _graph_requests(spark, root)
    _quarantine(spark, graph.neighborhood_requests(requests)[1], "neighborhood")
    return graph.citation_neighborhood(c.works, metrics_of(c, communities=False), edges, requests)


def community_subgraph(spark: SparkSession, root: str) -> DataFrame:
    """The subgraph of the largest community (ties: smallest id), 100 nodes at most."""
    c = corpus(spark, root)
    m = metrics_of(c)
    largest = graph.community_stats(m, 1).first()
    if largest is None:
        return graph.community_subgraph(c.works, m, graph.valid_edges(c.citations, c.works), -1)
    edges = graph.valid_edges(c.citations, c.works)
    return graph.community_subgraph(c.works, m, edges, int(largest["community_id"]))


def citation_path(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    requests = _graph_requests(spark, root)
    _quarantine(spark, graph.path_requests(requests)[1], "path")
    return graph.citation_path(c.works, graph.valid_edges(c.citations, c.works), requests)


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.graph_stats(c.works, graph.valid_edges(c.citations, c.works), metrics_of(c))


def community_stats(spark: SparkSession, root: str) -> DataFrame:
    return graph.community_stats(metrics_of(corpus(spark, root)))


def seed_papers(spark: SparkSession, root: str) -> DataFrame:
    c = corpus(spark, root)
    return graph.seed_papers(c.works, metrics_of(c, communities=False))


# People and related works --------------------------------------------------------------

def resolve_authors(spark: SparkSession, root: str) -> DataFrame:
    """Persons behind the author names, told apart by ORCID, with papers and citations."""
    deduped = stored(etl.dedup_works(etl.unify_with_orcids(read_all_records(spark, root))))
    return people.resolve_authors(deduped, graph.citation_counts(etl.build_citations(deduped), deduped))


def author_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every person: works, citations, h-index, years, fields and co-authors."""
    deduped = stored(etl.dedup_works(etl.unify_with_orcids(read_all_records(spark, root))))
    return people.author_profiles(deduped, graph.citation_counts(etl.build_citations(deduped), deduped))


def collaboration_network(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of authors with joint works."""
    c = corpus(spark, root)
    return people.collaboration_network(c.works, c.work_authors)


# Rankings ----------------------------------------------------------------------------




# Corpus statistics and data quality ----------------------------------------------------


# Corpus selection and landing summaries ------------------------------------------------

def _most_frequent(df: DataFrame, col, n: int) -> list:
    """The ``n`` most frequent non-null values of an expression (a bounded top-k)."""
    top = (
        df.select(col.alias("v")).where(F.col("v").isNotNull())
        .groupBy("v").count().orderBy(F.col("count").desc(), F.col("v").asc()).limit(n)
    )
    return [r["v"] for r in top.collect()]


def select_by_category(spark: SparkSession, root: str) -> DataFrame:
    """arXiv records in the three most common categories, submitted 2015 to 2024."""
    from datetime import date

    arxiv = read_records(spark, root, "arxiv")
    cats = _most_frequent(arxiv, F.explode("categories"), 3)
    return selection.select_by_category(arxiv, cats, date(2015, 1, 1), date(2024, 12, 31))


def select_by_phrase(spark: SparkSession, root: str) -> DataFrame:
    """PubMed records mentioning any of the three most common long title words."""
    pubmed = read_records(spark, root, "pubmed")
    words = F.explode(F.split(F.lower("title"), r"[^\p{L}\p{N}_]+"))
    phrases = _most_frequent(pubmed.select(words.alias("w")).where(F.length("w") >= 7), F.col("w"), 3)
    return selection.select_by_phrase(pubmed, phrases)


def select_by_concept(spark: SparkSession, root: str) -> DataFrame:
    """OpenAlex records with a common concept, published 2010 to 2025, with a DOI, cited more than 5 times."""
    from datetime import date

    openalex = read_records(spark, root, "openalex")
    concepts = _most_frequent(openalex, F.explode("concepts.id"), 3)
    return selection.select_by_concept(openalex, concepts, date(2010, 1, 1), date(2025, 12, 31), True, 5)


def year_balanced_sample(spark: SparkSession, root: str) -> DataFrame:
    return selection.year_balanced_sample(read_records(spark, root, "arxiv"))


def cap_per_source(spark: SparkSession, root: str) -> DataFrame:
    return selection.cap_per_source(read_all_records(spark, root))


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return selection.ingest_summary(read_all_records(spark, root))


def approx_corpus_overview(spark: SparkSession, root: str) -> DataFrame:
    return selection.approx_corpus_overview(read_all_records(spark, root))




# Text features, topics and trends ---------------------------------------------------------

def _word_lists(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.sources.records import read_word_lists

    return read_word_lists(spark, root)


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.operators import text

    stop = text.word_list(_word_lists(spark, root), "stop")

    return stored(text.tokenize_abstracts(corpus(spark, root).works, stop))


def _topic_run(spark: SparkSession, root: str):
    from paperlake.plans.analytics_job import topic_outputs

    c = corpus(spark, root)
    return c, topic_outputs(c.works, _word_lists(spark, root))


def tokenize_abstracts(spark: SparkSession, root: str) -> DataFrame:
    return _tokens(spark, root)


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.operators import text

    return text.build_vocabulary(_tokens(spark, root))


def bigram_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.operators import text

    return text.bigram_vocabulary(_tokens(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.operators import text

    tokens = _tokens(spark, root)
    return text.tfidf_weights(tokens, text.build_vocabulary(tokens))


def fit_topics(spark: SparkSession, root: str) -> DataFrame:
    return _topic_run(spark, root)[1].terms


def label_topics(spark: SparkSession, root: str) -> DataFrame:
    return _topic_run(spark, root)[1].topics


def assign_topics(spark: SparkSession, root: str) -> DataFrame:
    return _topic_run(spark, root)[1].work_topics


def list_topics(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.operators import topics

    _, t = _topic_run(spark, root)
    return topics.list_topics(t.topics, t.work_topics)


def _largest_topic(work_topics: DataFrame) -> int:
    """The topic with the most assigned works (ties: smallest id); 0 when nothing is assigned."""
    top = _most_frequent(work_topics, F.col("topic_id"), 1)
    return int(top[0]) if top else 0


def topic_papers(spark: SparkSession, root: str) -> DataFrame:
    """Page 1 of the largest topic."""
    from paperlake.operators import topics

    c, t = _topic_run(spark, root)
    return topics.topic_papers(c.works, t.work_topics, _largest_topic(t.work_topics))


def topic_authors(spark: SparkSession, root: str) -> DataFrame:
    """Top authors of the largest topic."""
    from paperlake.operators import topics

    c, t = _topic_run(spark, root)
    return topics.topic_authors(c.authors, c.work_authors, t.work_topics, _largest_topic(t.work_topics))


def topic_year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Year histogram of the largest topic."""
    from paperlake.operators import topics

    c, t = _topic_run(spark, root)
    return topics.topic_year_histogram(c.works, t.work_topics, _largest_topic(t.work_topics))


def topic_details(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.operators import topics

    c, t = _topic_run(spark, root)
    return topics.topic_details(t.topics, c.works, t.work_topics, c.authors, c.work_authors)


def assign_new_works(spark: SparkSession, root: str) -> DataFrame:
    """Topics of the works landed since the cut date, by a model of the earlier ones.

    The model is kept below the shared folder under a name made from the earlier works and the word
    lists, so another run over the same tables finds it.
    """
    from paperlake.plans.topic_updates import assign_new_works as assign

    raw, words = read_all_records(spark, root), _word_lists(spark, root)
    earlier = curate(_landed_before(raw, DEFAULT_CUT, True)).works
    content = lambda df, *columns: df.agg(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")).first()[0]
    name = F.sha2(F.lit(f"{content(earlier, 'work_id', 'abstract')} {content(words, 'list_name', 'word')}"), 256)
    store = f"{shared_dir(spark)}/paperlake-topics-{spark.range(1).select(name).first()[0][:16]}"
    return assign(earlier, curate(raw).works, words, store)


def topic_coherence(spark: SparkSession, root: str) -> DataFrame:
    """How closely each topic's 15 top terms occur together in the abstracts."""
    from paperlake.operators import topic_quality

    _, t = _topic_run(spark, root)
    return topic_quality.topic_coherence(t.tokens, t.terms)


def topic_period_trends(spark: SparkSession, root: str) -> DataFrame:
    """Topic shares by month and quarter, with rolling means and their yearly change."""
    from paperlake.operators import period_trends

    c, t = _topic_run(spark, root)
    return period_trends.topic_period_trends(c.works, t.work_topics, t.topics)


def analytics_run(spark: SparkSession, root: str) -> DataFrame:
    """ETL then analytics into fresh folders below the shared folder; one row per written table."""
    from paperlake.plans.analytics_job import run_analytics

    curated = run_etl(spark, read_all_records(spark, root), scratch_path(spark, "curated"))
    return run_analytics(spark, curated, _word_lists(spark, root), scratch_path(spark, "analytics"))


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the curated tables and the marts that need no topics, open all as SQL views, and list them with their rows."""
    from paperlake.plans.analytics_job import AnalyticsSwitches, run_analytics
    from paperlake.sources import records

    curated, marts = scratch_path(spark, "curated"), scratch_path(spark, "analytics")
    run_analytics(spark, run_etl(spark, read_all_records(spark, root), curated), _word_lists(spark, root), marts, AnalyticsSwitches(topics=False))
    return records.list_tables(spark, records.load_tables(spark, curated, marts))




# Search ------------------------------------------------------------------------------------

def _search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


DEFAULT_CUT = "2026-03-01"


def _landed_before(raw: dict[str, DataFrame], cut: str, before: bool) -> dict[str, DataFrame]:
    cond = F.col("ingest_date") < F.lit(cut).cast("date")
    return {s: df.where(cond if before else ~cond) for s, df in raw.items()}




# Harvested pages, the raw zone and streaming ---------------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.sources.records import read_harvest_pages

    return read_harvest_pages(spark, root)


def write_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Land the three record tables into a fresh raw zone; one row per batch file."""
    from paperlake.sources.raw_zone import write_raw_zone as write

    return write(spark, read_all_records(spark, root), scratch_path(spark, "raw-zone"))


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Land the record tables, then read the zone back: lines read, kept and rejected per source."""
    from paperlake.sources.raw_zone import read_raw_zone as read
    from paperlake.sources.raw_zone import write_raw_zone as write

    zone = scratch_path(spark, "raw-zone")
    write(spark, read_all_records(spark, root), zone)
    _, counts = read(spark, zone, quarantine=f"{zone}/_quarantine")
    return counts


def raw_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.sources.raw_zone import raw_zone_stats as stats_of
    from paperlake.sources.raw_zone import write_raw_zone as write

    zone = scratch_path(spark, "raw-zone")
    write(spark, read_all_records(spark, root), zone)
    return stats_of(spark, zone)


def harvest_incremental_landing(spark: SparkSession, root: str) -> DataFrame:
    """Stream the harvest_pages table into a fresh raw zone with its own checkpoint."""
    from paperlake.streaming.harvest import harvest_incremental_landing as land

    work = scratch_path(spark, "landing")
    return land(spark, table_pattern(root, "harvest_pages"), f"{work}/raw", f"{work}/state", f"{work}/checkpoint")


def harvest_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """Land the harvested pages, then rebuild the curated tables from them and the records landed before."""
    from paperlake.sources.raw_zone import read_raw_zone as read
    from paperlake.streaming.harvest import harvest_incremental_landing as land

    work = scratch_path(spark, "refresh")
    land(spark, table_pattern(root, "harvest_pages"), f"{work}/raw", f"{work}/state", f"{work}/checkpoint")
    harvested, _ = read(spark, f"{work}/raw", quarantine=f"{work}/quarantine")
    return refresh(spark, read_all_records(spark, root), harvested, f"{work}/curated")


def citation_gains(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed records into a fresh table of citation counts."""
    from paperlake.streaming.citations import citation_gains as gains

    work = scratch_path(spark, "citation-gains")
    return gains(spark, table_pattern(root, "openalex_records"), f"{work}/table", f"{work}/checkpoint")


def harvest_stream_monitor(spark: SparkSession, root: str) -> DataFrame:
    from paperlake.streaming.harvest import harvest_stream_monitor as monitor

    work = scratch_path(spark, "monitor")
    return monitor(spark, table_pattern(root, "harvest_pages"), f"{work}/out", f"{work}/checkpoint")




def works_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Curated works that the rows landed since the cut date added, changed or replaced."""
    from paperlake.operators.changes import works_change_feed as feed

    raw = read_all_records(spark, root)
    return feed(etl.unify_sources(_landed_before(raw, DEFAULT_CUT, True)), etl.unify_sources(raw))


def incremental_works_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build state from rows landed before the cut date, merge the later rows into it, return merged works."""
    from paperlake.plans.incremental import initial_state, merge_stored, read_state, write_state
    from paperlake.schemas import WORKS_COLUMNS

    raw = read_all_records(spark, root)
    path = scratch_path(spark, "state")
    write_state(initial_state(_landed_before(raw, DEFAULT_CUT, True)), path)
    merge_stored(spark, path, _landed_before(raw, DEFAULT_CUT, False))
    return read_state(spark, path).works.select(*WORKS_COLUMNS)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "etl", "graph", "rankings", "Curated", "curate", "run_etl",
    "scratch_path", "shared_dir", "read_all_records", "read_records", "read_table", "table_pattern", "annotations", "selection", "stats",
}]
