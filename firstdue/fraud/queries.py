"""Queries that generate leads for fraud investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstdue.fraud import evaluation, network, patterns, suspects
from firstdue.plans.options import DEFAULTS, Options
from firstdue.plans.screening import Screening
from firstdue.reports.ageing import monthly_book
from firstdue.session import run_concurrently
from firstdue.sources.scratch import materialize


def customer_watchlist(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Rank flagged customers by their early defaults across all products."""
    return suspects.customer_watchlist(options.screening(spark, data_dir).default_mart)


def top_never_pay(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return the ten largest never-pay exposures per month and product."""
    return suspects.top_never_pay(options.screening(spark, data_dir).default_mart)


def review_sample(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by risk class and year."""
    return suspects.review_sample(options.screening(spark, data_dir).default_mart)


def heavy_customers(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find the customers who account for a large share of all delinquent observations."""
    return suspects.find_heavy_hitters(
        options.screening(spark, data_dir).conform_history
    )


def fpd_spikes(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Flag months in which a product's first payment default rate spikes above its baseline."""
    return patterns.detect_fpd_spikes(options.screening(spark, data_dir).fpd_result)


def loan_stacking(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find loans opened in quick succession by the same customer."""
    screening = options.screening(spark, data_dir)
    mart, portfolio = _load_mart_and_portfolio(screening)
    return patterns.loan_stacking(
        patterns.get_originations(portfolio), mart, hot=screening.hot_customers
    )


def opened_while_late(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find loans granted to customers who were already delinquent on another loan."""
    screening = options.screening(spark, data_dir)
    intervals, (mart, portfolio) = run_concurrently(
        spark,
        lambda: materialize(patterns.get_delinquency_intervals(screening.daily_dpd)),
        lambda: _load_mart_and_portfolio(screening),
    )
    return patterns.opened_while_late(
        patterns.get_originations(portfolio), intervals, mart, screening.hot_customers
    )


def card_bust_out(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find cards that were maxed out soon after opening and then defaulted."""
    screening = options.screening(spark, data_dir)
    return patterns.card_bust_out(
        screening.default_mart, screening.conform_cards, screening.config
    )


def reaged_loans(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find loans whose days past due were reset or restarted with no drop in balance."""
    screening = options.screening(spark, data_dir)
    return patterns.reaged_loans(
        monthly_book(screening.portfolio_union), screening.config
    )


def holder_rings(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find rings of customers connected by shared loans, with each ring's never-payer count."""
    screening = options.screening(spark, data_dir)
    members, never_payers = run_concurrently(
        spark,
        lambda: network.find_ring_members(
            network.get_distinct_holdings(
                screening.portfolio_union, screening.hot_loans
            )
        ),
        lambda: materialize(network.get_never_payers(screening.default_mart)),
    )
    return network.holder_rings(members, never_payers)


def never_pay_distance(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Return each connected customer's nearest never-payer and the distance in shared-loan hops."""
    return network.never_pay_distance(
        *_load_holdings_and_never_payers(options.screening(spark, data_dir))
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Score each customer by propagating risk from never-payers over shared loans."""
    return network.risk_propagation(
        *_load_holdings_and_never_payers(options.screening(spark, data_dir))
    )


def customer_successor(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Resolve each changed customer id to its final id, to track defaulters across id changes."""
    screening = options.screening(spark, data_dir)
    return network.resolve_customer_successors(screening.raw_history, screening.config)


def never_payer_aliases(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Find never-payers' other customer ids, so new credit can be declined under those too."""
    screening = options.screening(spark, data_dir)
    id_changes = network.get_customer_id_changes(
        screening.raw_history, screening.config
    )
    return network.never_payer_aliases(
        id_changes, network.get_never_payers(screening.default_mart)
    )


def signal_precision(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Evaluate how well the flags, watchlist, rings and patterns predict loan write-offs."""
    screening = options.screening(spark, data_dir).share("default_mart")
    (mart, portfolio), intervals, members = run_concurrently(
        spark,
        lambda: _load_mart_and_portfolio(screening),
        lambda: materialize(patterns.get_delinquency_intervals(screening.daily_dpd)),
        lambda: network.find_ring_members(
            network.get_distinct_holdings(
                screening.portfolio_union, screening.hot_loans
            )
        ),
    )
    originations = materialize(patterns.get_originations(portfolio))
    rings = network.holder_rings(members, network.get_never_payers(mart))
    leads = {
        "customer_watchlist": suspects.customer_watchlist(mart),
        "holder_rings": rings.filter("never_pay_members > 0"),
        "loan_stacking": patterns.loan_stacking(
            originations, mart, hot=screening.hot_customers
        ),
        "opened_while_late": patterns.opened_while_late(
            originations, intervals, mart, screening.hot_customers
        ),
        "card_bust_out": patterns.card_bust_out(
            mart, screening.conform_cards, screening.config
        ),
    }
    return evaluation.signal_precision(mart, screening.conform_history, leads)


def _load_mart_and_portfolio(screening: Screening) -> list[DataFrame]:
    return screening.share("portfolio_build").stages("default_mart", "portfolio_build")


def _load_holdings_and_never_payers(screening: Screening) -> list[DataFrame]:
    return run_concurrently(
        screening.inputs.spark,
        lambda: materialize(
            network.get_distinct_holdings(
                screening.portfolio_union, screening.hot_loans
            )
        ),
        lambda: materialize(network.get_never_payers(screening.default_mart)),
    )
