"""Resolve links between pages: redirects, birth places, series, contributors and PageRank.

A title resolves to the page with exactly that title. If several pages share it, the highest ``page_id`` is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    rtrim,
    size,
    when,
    zeroifnull,
)

from litdex.functions.arrays import null_to_empty_array
from litdex.functions.infobox import AUTHOR_PARAMS, get_parameter_value, parse_infobox
from litdex.functions.markup import first_link_target, link_targets
from litdex.operators.barriers import block_pushdown
from litdex.operators.graphs import resolve_chains, page_rank
from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def explode_infobox_parameters(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, param_no, infobox_type, name, value)`` for each parameter of each page's first infobox."""
    exploded_parameter = posexplode("box.parameters").alias("place", "parameter")
    parameters = _with_infobox(pages).select("page_id", "box.type", exploded_parameter)
    return parameters.select(
        "page_id",
        (col("place") + 1).alias("param_no"),
        col("type").alias("infobox_type"),
        "parameter.*",
    )


def follow_redirects(pages: DataFrame) -> DataFrame:
    """Return each redirect's ``status`` (resolved, broken or loop) and final target page."""
    title_lookup = materialize(_build_title_lookup(pages, "redirect_to"))
    chains = _follow_link_chains(pages, "redirect_to", title_lookup)
    targets = title_lookup.where(isnull("redirect_to")).select(
        col("page_id").alias("end"), "title"
    )
    is_resolved = isnotnull("title")
    resolutions = skew_join(chains, targets, ["end"], "left").select(
        col("node").alias("page_id"),
        when(is_resolved, "resolved").when(isnull("end"), "loop").alias("status"),
        when(is_resolved, col("end")).alias("target_page_id"),
        col("title").alias("target_title"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )
    redirects = pages.where(isnotnull("redirect_to")).select("page_id")
    return redirects.join(resolutions, "page_id", "left").fillna("broken", "status")


def resolve_titles(pages: DataFrame) -> DataFrame:
    """Return ``(title, page_id)``, mapping each title to its target page after following redirects."""
    title_lookup = materialize(_build_title_lookup(pages, "redirect_to"))
    chain_ends = _follow_link_chains(pages, "redirect_to", title_lookup).select(
        col("node").alias("page_id"), "end"
    )
    articles = title_lookup.where(isnull("redirect_to")).select("title", "page_id")
    redirected = title_lookup.join(chain_ends, "page_id").select(
        "title", col("end").alias("page_id")
    )
    return articles.unionByName(
        skew_join(redirected, articles.select("page_id"), ["page_id"], "left_semi")
    )


def extract_credits(pages: DataFrame) -> DataFrame:
    """Return ``(book_page_id, role, target)`` for each link in a book's author and editor parameters."""
    credit_params = explode_infobox_parameters(pages).where(
        (col("infobox_type") == "book") & col("name").isin(*AUTHOR_PARAMS)
    )
    return credit_params.select(
        col("page_id").alias("book_page_id"),
        rtrim("name", lit("s")).alias("role"),
        explode(link_targets(col("value"))).alias("target"),
    ).where(col("target") != "")


def link_contributors(pages: DataFrame, writers: DataFrame) -> DataFrame:
    """Link each book's authors and editors to ``writers``, a table of ``(page_id, nationality)``."""
    writer_lookup = skew_join(
        resolve_titles(pages), writers.select("page_id", "nationality"), ["page_id"]
    ).select(
        col("title").alias("target"),
        col("page_id").alias("writer_page_id"),
        "nationality",
    )
    linked = skew_join(
        materialize(extract_credits(pages).distinct()),
        writer_lookup,
        ["target"],
        "left",
    )
    return linked.select(
        "book_page_id", "role", "target", "writer_page_id", "nationality"
    )


def find_birth_countries(pages: DataFrame) -> DataFrame:
    """Resolve each writer's birth place to a country by following ``subdivision_name`` links."""
    infobox = col("box")
    places = materialize(
        _with_infobox(pages).select(
            "page_id",
            "title",
            "box.type",
            _infobox_link_target(infobox, "birth_place").alias("born_in"),
            when(
                infobox["type"] != "country",
                _infobox_link_target(infobox, "subdivision_name"),
            ).alias("lies_in"),
        )
    )
    title_lookup = _build_title_lookup(places)
    chains = (
        _follow_link_chains(places, "lies_in", title_lookup)
        .withColumn("loops", isnull("end"))
        .withColumnRenamed("node", "next")
    )
    writers = places.where(col("type") == "writer").select(
        "page_id", col("born_in").alias("title")
    )
    writer_chains = skew_join(
        skew_join(writers, title_lookup.toDF("title", "next"), ["title"], "left"),
        chains,
        ["next"],
        "left",
    )
    countries = (
        places.where(col("type") == "country")
        .select("page_id", "title")
        .toDF("end", "country")
    )
    is_resolved = isnotnull("country")
    status = (
        when(is_resolved, "resolved")
        .when(isnull("title"), "no_link")
        .when(col("loops"), "loop")
    )
    return skew_join(
        writer_chains.withColumn("end", coalesce("end", "next")),
        countries,
        ["end"],
        "left",
    ).select(
        "page_id",
        status.otherwise("broken").alias("status"),
        "country",
        when(is_resolved, zeroifnull("hops") + 1).cast("int").alias("hops"),
    )


def order_series(pages: DataFrame) -> DataFrame:
    """Return the series' first book, the volume number and the series size for each book that has or is a predecessor."""
    book_pages = _with_infobox(pages).where(col("box.type") == "book")
    books = materialize(
        book_pages.select(
            "page_id",
            "title",
            _infobox_link_target(col("box"), "preceded_by").alias("follows"),
        )
    )
    chains = _follow_link_chains(books, "follows", _build_title_lookup(books))
    series = (
        chains.where(isnotnull("end"))
        .groupBy("end")
        .agg((count("*") + 1).alias("series_size"))
    )
    first_volumes = series.withColumns({"node": col("end"), "hops": lit(0)})
    return (
        skew_join(chains, series, ["end"], "left")
        .unionByName(first_volumes)
        .select(
            col("node").alias("page_id"),
            col("end").alias("first_page_id"),
            (col("hops") + 1).cast("int").alias("volume"),
            "series_size",
            isnull("end").alias("endless"),
        )
    )


def rank_articles(pages: DataFrame) -> DataFrame:
    """Return each article's PageRank, in-degree and out-degree in the article link graph."""
    articles = pages.where((col("ns") == 0) & isnull("redirect_to"))
    article_ids = articles.select(col("page_id").alias("node"))
    title_to_node = skew_join(
        resolve_titles(pages).toDF("title", "node"), article_ids, ["node"], "left_semi"
    )
    links = articles.select(
        col("page_id").alias("source"),
        explode(link_targets(col("wikitext"))).alias("title"),
    )
    adjacency = (
        skew_join(materialize(links), title_to_node, ["title"])
        .where(col("source") != col("node"))
        .groupBy("source")
        .agg(collect_set("node").alias("targets"))
        .toDF("node", "targets")
    )
    nodes = materialize(
        article_ids.join(adjacency, "node", "left").withColumn(
            "targets", null_to_empty_array(col("targets"))
        )
    )
    in_degrees = nodes.select(explode("targets").alias("node")).groupBy("node").count()
    ranks = page_rank(nodes, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING)
    return (
        ranks.join(nodes, "node")
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("page_id"),
            col("rank").alias("link_rank"),
            zeroifnull("count").alias("in_degree"),
            size("targets").cast("bigint").alias("out_degree"),
        )
    )


def _with_infobox(pages: DataFrame) -> DataFrame:
    return block_pushdown(
        pages.withColumn("box", parse_infobox(col("wikitext"))), "box"
    )


def _infobox_link_target(infobox: Column, param_name: str) -> Column:
    return first_link_target(get_parameter_value(infobox, param_name))


def _build_title_lookup(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the highest ``page_id`` for each ``title``, along with that page's ``extra_cols``."""
    extra_aggs = (max_by(name, "page_id").alias(name) for name in extra_cols)
    return (
        pages.where(isnotnull("title"))
        .groupBy("title")
        .agg(F.max("page_id").alias("page_id"), *extra_aggs)
    )


def _follow_link_chains(
    pages: DataFrame, link_col: str, title_lookup: DataFrame
) -> DataFrame:
    """Follow the titles in ``link_col`` transitively; ``title_lookup`` comes from ``_build_title_lookup``."""
    links = pages.select("page_id", link_col).dropna().toDF("node", "title")
    return resolve_chains(
        skew_join(
            links, title_lookup.select("title", col("page_id").alias("next")), ["title"]
        )
    )
