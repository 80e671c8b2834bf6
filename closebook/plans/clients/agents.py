"""Reports on the hierarchy of introducing agents, which may be deep and may contain cycles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from closebook.functions.ledger import is_closed, is_trade
from closebook.functions.money import CONVERTED
from closebook.operators.hierarchy import resolve_hierarchy
from closebook.operators.joins import skew_join
from closebook.operators.rows import first_matching_label
from closebook.plans.enrich import aggregate_pnl_by_account
from closebook.sources.book import Book, Source
from closebook.sources.workspace import materialize


def _build_agent_edges(book: Book) -> DataFrame:
    """Return each user as a `node`, with its agent as `parent` if the agent is also a user."""
    agents = book.users.filter("login > 0").selectExpr(
        "login AS agent_account", "login AS parent"
    )
    joined = skew_join(
        book.users, agents, ["agent_account"], spread_by=["login"], how="left"
    )
    return joined.selectExpr("login AS node", "parent")


def agent_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's root agent and depth, or a flag if its agent chain reaches a cycle."""
    states = {"rooted": isnull("loop"), "in_loop": col("in_loop")}
    return resolve_hierarchy(_build_agent_edges(Book.of(spark, source))).select(
        col("node").alias("login"),
        col("top").alias("top_login"),
        col("depth").cast("int"),
        first_matching_label(states, "under_loop").alias("chain_state"),
    )


def agent_downline_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up account counts and realised EUR P&L for each agent's direct and full downline."""
    book = Book.of(spark, source)
    account_pnl = aggregate_pnl_by_account(
        book.trades.filter(is_trade() & is_closed()), book
    )
    users = materialize(
        _build_agent_edges(book)
        .join(account_pnl.selectExpr("login AS node", "pnl_eur"), "node", "left")
        .selectExpr(
            "node",
            "parent",
            "1L AS accounts",
            f"nvl(pnl_eur, 0)::{CONVERTED} AS pnl_eur",
        )
    )
    measures = ["accounts", "pnl_eur"]

    def sum_measures(prefix: str) -> list[Column]:
        return [F.sum(name).alias(f"{prefix}_{name}") for name in measures]

    trees = resolve_hierarchy(users, measures).withColumnsRenamed(
        {name: f"tree_{name}" for name in measures}
    )
    nodes = users.join(trees, "node")
    # A node in a cycle is an ancestor of every node whose chain reaches that cycle.
    cycle_totals = (
        nodes.filter(isnotnull("loop")).groupBy("loop").agg(*sum_measures("tree"))
    )
    cycle_nodes = nodes.filter("in_loop").drop("tree_accounts", "tree_pnl_eur")
    subtree_totals = nodes.filter("NOT in_loop").unionByName(
        skew_join(
            cycle_nodes,
            cycle_totals,
            ["loop"],
            ["node"],
            sample_from=trees.filter("in_loop"),
        )
    )
    clients = users.filter("parent != node")
    direct_totals = clients.groupBy(col("parent").alias("node")).agg(
        *sum_measures("direct")
    )
    return subtree_totals.join(direct_totals, "node").selectExpr(
        "node AS agent_login",
        "direct_accounts",
        "tree_accounts - accounts AS downline_accounts",
        "direct_pnl_eur::DOUBLE AS direct_pnl_eur",
        f"(tree_pnl_eur::{CONVERTED} - pnl_eur)::DOUBLE AS downline_pnl_eur",
    )
