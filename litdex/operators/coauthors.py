"""Group authors and editors into connected components of the co-authorship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from litdex.operators.graphs import connected_components
from litdex.operators.joins import skew_join
from litdex.sources.scratch import materialize


def find_coauthor_groups(book_credits: DataFrame) -> DataFrame:
    """Map ``(book_page_id, target)`` credits to ``(person, group_name, group_size, n_partners)``."""
    members = materialize(
        book_credits.groupBy("book_page_id")
        .agg(sort_array(collect_set("target")).alias("people"))
        .where(size("people") > 1)
        .groupBy("people")
        .agg(F.min("book_page_id").alias("team"))
        .select(
            "team",
            size("people").alias("team_size"),
            col("people")[0].alias("first"),
            "people",
        )
        .select("team", "team_size", "first", explode("people").alias("person"))
    )
    # Linking each member to the team's first person gives the same components as linking all pairs.
    star_edges = (
        members.where(col("person") != col("first"))
        .select("first", "person")
        .toDF("a", "b")
    )
    people = connected_components(star_edges).withColumnRenamed("node", "person")
    groups = people.groupBy("component").agg(
        F.min("person").alias("group_name"), count("*").alias("group_size")
    )
    people_with_groups = skew_join(people, groups, ["component"])
    return people_with_groups.join(_count_coauthors(members), "person").select(
        "person", "group_name", "group_size", "n_partners"
    )


def _count_coauthors(members: DataFrame) -> DataFrame:
    """Count each person's distinct co-authors.

    People in exactly the same teams (peers) are collapsed into one representative, weighted by their number.
    Their largest team is counted by its size, and only co-authors from their other teams are enumerated.
    This keeps an anthology with thousands of contributors, or its editions, from exploding into millions of pairs.
    """
    # Fingerprint each person's set of teams with sums of independent hashes, to avoid large arrays for prolific authors.
    team_set_hashes = (
        F.sum(xxhash64(lit(seed), "team").cast("decimal(38)")) for seed in range(2)
    )
    people = materialize(
        members.groupBy("person").agg(
            array(*team_set_hashes).alias("peers"),
            F.max(struct("team_size", "team")).alias("largest"),
        )
    )
    by_team_set = people.groupBy("peers", "largest")
    representatives = materialize(
        by_team_set.agg(F.min("person").alias("person"), count("*").alias("n"))
    )
    memberships = materialize(
        skew_join(members.select("team", "person"), representatives, ["person"])
    )

    team_partners = memberships.select("team", col("person").alias("partner"), "n")
    other_teams = memberships.selectExpr(
        "person", "team", "largest.team AS main_team"
    ).where("team != main_team")
    coauthor_pairs = (
        skew_join(other_teams, team_partners, ["team"], right_repeats=True)
        .drop("team")
        .distinct()
    )
    extra_counts = (
        skew_join(
            coauthor_pairs,
            team_partners.toDF("main_team", "partner", "n").drop("n"),
            ["main_team", "partner"],
            "left_anti",
        )
        .groupBy("person")
        .agg(F.sum("n").alias("n_further"))
    )
    n_partners = col("largest.team_size") - 1 + zeroifnull("n_further")
    partner_counts = representatives.join(extra_counts, "person", "left").select(
        "peers", n_partners.alias("n_partners")
    )
    return skew_join(people, partner_counts, ["peers"]).select("person", "n_partners")
