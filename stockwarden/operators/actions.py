"""The six exception rules and the action list they produce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from stockwarden.config import DEFAULT_THRESHOLDS, Thresholds
from stockwarden.functions.labels import format_message, format_nullable
from stockwarden.functions.supply import CRITICAL, LOW_STOCK, REORDER_NOW, STOCKOUT_RISK
from stockwarden.operators.fulfillment import low_fill_products
from stockwarden.operators.joins import union_entities
from stockwarden.operators.ordering import with_row_number
from stockwarden.operators.vendors import underperforming_vendors


class Rule(NamedTuple):
    """An exception rule. Actions are sorted by `rank`, not by priority label."""

    rank: int
    name: str
    priority: str


# Rank, display name and priority label of each rule.
EMERGENCY_REORDER = Rule(1, "EMERGENCY REORDER", "URGENT")
STOCKOUT_REORDER = Rule(2, "REORDER NOW", "HIGH")
PLAN_REORDER = Rule(3, "PLAN REORDER", "MEDIUM")
REORDER_POINT_REACHED = Rule(4, "REORDER POINT REACHED", "MEDIUM")
EVALUATE_VENDOR = Rule(5, "EVALUATE VENDOR", "VENDOR")
IMPROVE_FILL_RATE = Rule(6, "IMPROVE FILL RATE", "MEDIUM")

# Maps each risk tier to the rule it triggers and the message template for the buyer.
STOCK_RULES = {
    CRITICAL: (
        EMERGENCY_REORDER,
        "Order {product_name} today: {current_stock} units on hand ({days_of_supply:0.0} days) "
        "against a safety stock of {safety_stock} units.",
    ),
    STOCKOUT_RISK: (
        STOCKOUT_REORDER,
        "Order {product_name} now: stock lasts {days_of_supply:0.0} days at {weekly_demand_avg} units a week.",
    ),
    LOW_STOCK: (
        PLAN_REORDER,
        "Order {product_name} within 5 days: stock lasts {days_of_supply:0.0} days.",
    ),
    REORDER_NOW: (
        REORDER_POINT_REACHED,
        "Replenish {product_name}: {current_stock} units on hand against a reorder point of {reorder_point} units.",
    ),
}

# Maximum number of individual dashboard cards for each of rules 1 to 6.
CARDS_PER_RULE = (3, 3, 1, 1, 3, 0)

RULE_SORT_COLUMNS = ("metric", "entity_id")
_FINDING_COLUMNS = (
    "rule_rank",
    "rule",
    "priority",
    "entity_id",
    "entity_name",
    "metric",
    "incident_count",
    "action",
)


def _action_struct(rule: Rule, template: str) -> Column:
    return struct(
        lit(rule.rank).alias("rule_rank"),
        lit(rule.name).alias("rule"),
        lit(rule.priority).alias("priority"),
        format_message(template).alias("action"),
    )


def _build_findings(
    df: DataFrame, action: Column, entity: str, metric: str, incidents: str = "NULL"
) -> DataFrame:
    return (
        df.withColumn("verdict", action)
        .selectExpr(
            "verdict.*",
            f"{entity}_id AS entity_id",
            f"{entity}_name AS entity_name",
            f"{metric} AS metric",
            f"bigint({incidents}) AS incident_count",
        )
        .select(*_FINDING_COLUMNS)
    )


def stock_findings(
    risk: DataFrame, tiers: Sequence[str] = tuple(STOCK_RULES)
) -> DataFrame:
    """Return the reorder action for each product in the given risk tiers, in a single pass."""
    risk_level = col("risk_level")
    action = coalesce(
        *(
            when(risk_level == tier, _action_struct(*STOCK_RULES[tier]))
            for tier in tiers
        )
    )
    return _build_findings(
        risk.filter(risk_level.isin(*tiers)), action, "product", "days_of_supply"
    )


def vendor_findings(
    scorecard: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return an action for each vendor below the on-time target."""
    template = (
        "Review {vendor_name} ({country}) or line up a second source: {on_time_rate_pct:0.0%} on time, "
        f"{{gap:0.0}} points short of the {thresholds.on_time_target:.1f}% target, {{late_deliveries}} deliveries late."
    )
    flagged = underperforming_vendors(scorecard, thresholds)
    return _build_findings(
        flagged,
        _action_struct(EVALUATE_VENDOR, template),
        "vendor",
        "on_time_rate_pct",
        "late_deliveries",
    )


def fill_findings(
    fill_rates: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return an action for each product below the fill rate target."""
    template = (
        "Check deliveries and safety stock of {product_name}: {fill_rate_pct:0.0%} of demand filled, "
        "{backorder_count} line(s) backordered."
    )
    flagged = low_fill_products(fill_rates, thresholds)
    return _build_findings(
        flagged,
        _action_struct(IMPROVE_FILL_RATE, template),
        "product",
        "fill_rate_pct",
        "backorder_count",
    )


def all_findings(
    risk: DataFrame,
    scorecard: DataFrame,
    fill_rates: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the actions for all six rules, unordered. A product can have both a stock and a fill rate action."""
    return union_entities(
        [
            stock_findings(risk),
            vendor_findings(scorecard, thresholds),
            fill_findings(fill_rates, thresholds),
        ]
    )


def number_actions(findings: DataFrame) -> DataFrame:
    """Build the action list by numbering findings by rule rank, worst metric first within each rule."""
    return with_row_number(
        findings, ["rule_rank", *RULE_SORT_COLUMNS], "action_no"
    ).select("action_no", *_FINDING_COLUMNS)


def action_digest(
    findings: DataFrame, keep: Sequence[int] = CARDS_PER_RULE, max_names: int = 10
) -> DataFrame:
    """Build a dashboard card for each of a rule's worst `keep[rank - 1]` actions, and a summary card for the rest."""
    if len(keep) != len(CARDS_PER_RULE):
        raise ValueError(
            f"keep needs one number for each of the {len(CARDS_PER_RULE)} rules"
        )
    row_no = col("place")
    card_limit = element_at(lit(list(keep)), col("rule_rank"))
    first_row_no = least(row_no, card_limit + 1)
    ranked_name = when(
        row_no < first_row_no + max_names,
        struct(row_no, format_nullable("entity_name").alias("name")),
    )
    cards = (
        with_row_number(
            findings.drop("rule", "action"),
            RULE_SORT_COLUMNS,
            "place",
            restart="rule_rank",
        )
        .groupBy(
            "rule_rank",
            "priority",
            first_row_no.alias("first_place"),
            (row_no > card_limit).alias("folded"),
        )
        .agg(
            count("*").alias("action_count"),
            array_join(sort_array(collect_list(ranked_name))["name"], ", ").alias(
                "names"
            ),
            F.sum("incident_count").alias("incident_count"),
        )
    )
    # An unpartitioned window is safe here: there are at most sum(keep) + 6 cards.
    card_window = Window.orderBy("rule_rank", "first_place")
    return cards.select(
        row_number().over(card_window).alias("card_no"),
        "rule_rank",
        "priority",
        "folded",
        (F.sum("action_count").over(card_window) - col("action_count") + 1).alias(
            "first_action_no"
        ),
        "action_count",
        "names",
        "incident_count",
    ).orderBy("card_no")


def action_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two sets of findings and classify each as new, resolved, escalated, eased or open."""
    rank = col("rule_rank")
    subject = when(rank == EVALUATE_VENDOR.rank, "vendor").when(
        rank == IMPROVE_FILL_RATE.rank, "fill"
    )

    def select_with_prefix(findings: DataFrame, prefix: str) -> DataFrame:
        return findings.withColumn("subject", subject.otherwise("stock")).selectExpr(
            "subject",
            "entity_id",
            f"rule_rank AS {prefix}_rule_rank",
            f"metric AS {prefix}_metric",
        )

    old_rank = col("old_rule_rank")
    new_rank = col("new_rule_rank")
    outcome = (
        when(old_rank.isNull(), "new")
        .when(new_rank.isNull(), "resolved")
        .when(new_rank < old_rank, "escalated")
        .when(new_rank > old_rank, "eased")
        .otherwise("open")
    )
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), ["subject", "entity_id"], "full")
        .withColumn("outcome", outcome)
    )
