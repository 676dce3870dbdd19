"""Link analysis over shared identifiers, similar names and shared terminals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    substring_index,
)

from nightledger.functions.text import normalize_name, full_name
from nightledger.operators.graph import connected_components, nearest_sources
from nightledger.operators.joins import lookup_join, union_all
from nightledger.operators.similarity import find_similar_pairs
from nightledger.operators.spreading import propagate_scores
from nightledger.rules.holders import materialize_client_cards, with_blacklist_flag
from nightledger.session import materialize
from nightledger.sources.warehouse import Location, Warehouse

_CLIENT_NODE_PREFIX = "client:"


def identity_rings(spark: SparkSession, location: Location) -> DataFrame:
    """Group clients connected by shared passports or phones, current or historical, into rings.

    ``ring_id`` is the ring's smallest client id. ``listed_members`` counts the members that have
    ever held a blacklisted passport.
    """
    warehouse = Warehouse.open(spark, location)
    # Link each holder to the first holder to connect the group without generating every pair.
    links = _shared_identifiers(warehouse).selectExpr(
        "client_id AS high", "first_holder AS low"
    )
    edges = materialize(links.filter("high > low"))
    members = connected_components(edges).toDF("client_id", "ring_id")
    blacklisted = _blacklisted_clients(warehouse).withColumn("listed", lit(True))
    rings = (
        members.join(blacklisted, "client_id", "left")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_size"), count("listed").alias("listed_members"))
    )
    return lookup_join(members, rings, "ring_id", "inner")


def blacklist_link_distance(spark: SparkSession, location: Location) -> DataFrame:
    """Count each client's hops to the nearest blacklisted client via shared passports or phones."""
    warehouse = Warehouse.open(spark, location)
    client_node = concat(lit(_CLIENT_NODE_PREFIX), col("client_id").cast("string"))
    # The graph is bipartite (clients and identifiers), so one hop between clients is two edges.
    edges = (
        _shared_identifiers(warehouse).select(client_node, "identifier").toDF("a", "b")
    )
    sources = _blacklisted_clients(warehouse).select(
        client_node.alias("node"), col("client_id").alias("source")
    )
    return (
        nearest_sources(materialize(edges), materialize(sources))
        .filter(col("node").startswith(_CLIENT_NODE_PREFIX))
        .select(
            substring_index("node", ":", -1).try_cast("long").alias("client_id"),
            (col("distance") / 2).cast("int").alias("hops"),
            col("source").alias("nearest_listed"),
        )
    )


def card_terminal_risk_spread(
    spark: SparkSession, location: Location, passes: int = 10, restart: float = 0.15
) -> DataFrame:
    """Propagate risk from blacklisted holders' cards to other cards through shared terminals.

    Scores range from 0 to 1; see ``operators.spreading``.
    """
    warehouse = Warehouse.open(spark, location)
    clients = with_blacklist_flag(
        warehouse.read("bank_clients"), warehouse.read("fact_blacklist")
    )
    blacklisted = clients.filter("listed").select("client_id")
    seed_cards = (
        materialize_client_cards(warehouse, blacklisted).select("card_num").distinct()
    )
    links = (
        warehouse.read("fact_transactions")
        .select("card_num", "terminal")
        .dropna()
        .distinct()
    )
    edges = lookup_join(
        links, seed_cards.withColumn("prior", lit(1.0)), "card_num"
    ).fillna({"prior": 0.0})
    scores = propagate_scores(edges.toDF("left", "right", "prior"), passes, restart)
    return union_all(
        entity_scores.toDF("entity_key", "score").select(
            lit(entity).alias("entity"), "*"
        )
        for entity, entity_scores in zip(("card", "terminal"), scores)
    )


def similar_clients(spark: SparkSession, location: Location) -> DataFrame:
    """Find client pairs with the same date of birth and names within an edit distance of two.

    ``one_listed`` flags pairs with exactly one blacklisted client, a sign of blacklist evasion.
    """
    warehouse = Warehouse.open(spark, location)
    match_keys = ["date_of_birth", "name"]
    clients = materialize(
        with_blacklist_flag(
            warehouse.read("bank_clients"), warehouse.read("fact_blacklist")
        )
        .dropna(subset=["last_name", "first_name", "date_of_birth"])
        .select(
            "client_id",
            "listed",
            "date_of_birth",
            normalize_name(full_name()).alias("name"),
        )
    )
    names = clients.groupBy(match_keys).count()
    exact_matches = names.filter("count > 1").selectExpr(
        "date_of_birth", "name AS text_a", "name AS text_b", "0 AS distance"
    )
    pairs = find_similar_pairs(names.select(match_keys), *match_keys).unionByName(
        exact_matches
    )
    for side in "ab":
        client_lookup = clients.selectExpr(
            "date_of_birth",
            f"name AS text_{side}",
            f"struct(client_id, listed) AS {side}",
        )
        pairs = lookup_join(
            pairs, client_lookup, ["date_of_birth", f"text_{side}"], "inner"
        )
    return pairs.filter("distance > 0 OR a.client_id < b.client_id").selectExpr(
        "least(a.client_id, b.client_id) AS client_a",
        "greatest(a.client_id, b.client_id) AS client_b",
        "distance",
        "a.listed <> b.listed AS one_listed",
    )


def _shared_identifiers(warehouse: Warehouse) -> DataFrame:
    """Return each client's shared identifiers with their lowest client id as ``first_holder``."""

    def prefix_with_name(column: str) -> Column:
        return concat(lit(f"{column}:"), column)

    identifiers = explode(
        array(prefix_with_name("passport_num"), prefix_with_name("phone"))
    ).alias("identifier")
    client_identifiers = (
        warehouse.read("clients_hist").select("client_id", identifiers).dropna()
    )
    shared = (
        client_identifiers.groupBy("identifier")
        .agg(
            F.min("client_id").alias("first_holder"),
            F.max("client_id").alias("last_holder"),
        )
        .filter("first_holder < last_holder")
        .drop("last_holder")
    )
    return lookup_join(client_identifiers, shared, "identifier", "inner").distinct()


def _blacklisted_clients(warehouse: Warehouse) -> DataFrame:
    versions = with_blacklist_flag(
        warehouse.read("clients_hist"), warehouse.read("fact_blacklist")
    )
    return versions.filter("listed").select("client_id").distinct()
