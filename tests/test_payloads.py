"""Parsers on hand-made pages; the payloads below are made up for the tests."""

import json

PAGE = "page_id bigint, source string, batch_id string, request_cursor string, fetched_at timestamp, http_status int, payload string"


def _pages(spark, rows):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, s, b, "*", t, st, p) for i, s, b, st, p in rows], PAGE)


PUBMED = """<?xml version="1.0" ?><PubmedArticleSet>
<PubmedArticle><MedlineCitation><PMID Version="1">11</PMID><Article>
<Journal><Title> J Test </Title><JournalIssue><PubDate><Year>2020</Year><Month>Mar</Month></PubDate></JournalIssue></Journal>
<ArticleTitle>Role of <i>p53</i> in cells</ArticleTitle>
<Abstract><AbstractText Label="AIM">a</AbstractText><AbstractText>b</AbstractText></Abstract>
<AuthorList><Author><LastName>Lovelace</LastName><ForeName>Ada</ForeName>
<AffiliationInfo><Affiliation>First</Affiliation></AffiliationInfo><AffiliationInfo><Affiliation>Second</Affiliation></AffiliationInfo></Author>
<Author><ForeName>NoLast</ForeName></Author><Author><LastName>Solo</LastName></Author></AuthorList>
</Article>
<MeshHeadingList><MeshHeading><DescriptorName UI="D1" MajorTopicYN="Y">Cells</DescriptorName></MeshHeading></MeshHeadingList>
<KeywordList><Keyword>k1</Keyword><Keyword> </Keyword></KeywordList></MedlineCitation>
<PubmedData><ArticleIdList><ArticleId IdType="pubmed">11</ArticleId><ArticleId IdType="doi">10.1/own</ArticleId>
<ArticleId IdType="pmc">PMC9</ArticleId></ArticleIdList>
<ReferenceList><Reference><ArticleIdList><ArticleId IdType="doi">10.1/cited</ArticleId></ArticleIdList></Reference></ReferenceList>
</PubmedData></PubmedArticle>
<PubmedArticle><MedlineCitation><Article><ArticleTitle>No id</ArticleTitle></Article></MedlineCitation></PubmedArticle>
</PubmedArticleSet>"""

ATOM = """<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom" xmlns:arxiv="http://example.org/a">
<entry><id>https://example.org/abs/2301.00001v2</id><title>
  Title <sub>2</sub> here
</title><summary>	Sum  </summary>
<author><name>A One</name><arxiv:affiliation>Aff</arxiv:affiliation></author><author><arxiv:affiliation>x</arxiv:affiliation></author>
<category term="cs.X"/><category term="cs.Y"/><arxiv:primary_category term="cs.X"/>
<link href="h1"/><link href="h2" rel="related" type="application/pdf"/></entry>
<entry><id>https://example.org/no-id</id><title>skip</title></entry>
</feed>"""


def test_a_bare_resolver_address_is_no_doi(spark):
    from paperlake.functions.columns import doi_key

    dois = [("https://doi.org/",), ("http://doi.org/  ",), ("HTTPS://doi.org/10.1/A",), (" ",), (None,)]
    got = spark.createDataFrame(dois, "doi string").select(doi_key("doi").alias("k")).collect()
    assert [r.k for r in got] == [None, None, "10.1/a", None, None]
