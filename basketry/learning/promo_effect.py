"""Estimate whether promotions create incremental demand or cannibalize other items and later weeks.

Each item is its own control within a quarter: its units per shop order are compared across four phases,
namely during its promotion, just afterwards, during a rival's promotion, and on normal days. A category's
items are pooled into one rate ratio per phase with the Mantel-Haenszel estimator, which remains consistent
on sparse sales. The ratios give the counterfactual sales without promotions.

Assumes that promotion timing is independent of an item's own demand fluctuations, and that promotions
do not change the shop's order count.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry.models.exposure import PHASES, build_item_phases
from basketry.models.shop import Shop
from basketry.plans.warehouse import open_shop

# Significance threshold in standard errors. With many categories, two would give too many false positives.
SIGNIFICANCE = 3

# Number of bootstrap replicates for each method: item reweighting and count perturbation.
REPETITIONS = 50

# Minimum number of units required for a baseline or a verdict.
MIN_UNITS = 20

_EFFECTS = {"own_lift": "promo", "later_effect": "later", "rival_effect": "rival"}


def promo_causal_effect(
    spark: SparkSession,
    source: str,
    start: date | None = None,
    end: date | None = None,
    later_days: int = 14,
) -> DataFrame:
    """Estimate the units gained or lost through promotions, by default over all orders.

    scope           `category` (including the null category), or `shop` for the total
    own_lift        effect on promoted items during their promotion: `promo_units` minus `expected_units`
    inferred_units  promo_units of items promoted for a whole quarter, to which their category's ratio is applied
    later_effect    effect on the same items in the `later_days` after the promotion
    rival_effect    concurrent effect on other items of the same brand and category; null with too few normal days
    net_effect      sum of the three effects, with its `standard_error`
    verdict         new_demand, shifted_demand, or unclear
    """
    return estimate_promotion_effects(open_shop(spark, source), start, end, later_days)


def branch_promo_effect(
    spark: SparkSession,
    source: str,
    start: date | None = None,
    end: date | None = None,
    later_days: int = 14,
) -> DataFrame:
    """Compute `promo_causal_effect` for the branch, whose customers respond differently to the same promotions."""
    shop = open_shop(spark, source)
    catalog = {
        name: shop.stored[name]
        for name in shop.stored.keys() & {"dim_item_history", "dim_item", "dim_promo"}
    }
    branch = replace(shop, landing=replace(shop.landing, branch=True), stored=catalog)
    return estimate_promotion_effects(branch, start, end, later_days)


def estimate_promotion_effects(
    shop: Shop, start: date | None, end: date | None, later_days: int
) -> DataFrame:
    """Estimate effects per category and in total, using the larger of two bootstrap standard errors.

    Reweighting items captures bursty demand, but misses the variance of an item that dominates its
    category. Perturbing each count by its own standard deviation covers that case.
    """
    estimates = _compute_bootstrap_estimates(
        build_item_phases(shop, start, end, later_days, rivals=True)
    )
    metrics = ("promo_units", "inferred_units", "expected_units", *_EFFECTS)
    totals = estimates.groupingSets(
        [["repetition", "category"], ["repetition"]], "repetition", "category"
    ).agg(
        expr("IF(grouping(category) = 1, 'shop', 'category') AS scope"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    spillover = "later_effect + coalesce(rival_effect, 0)"

    def standard_error_expr(metric: str) -> str:
        stddevs = (f"stddev({metric}) FILTER (WHERE repetition {op} 0)" for op in "<>")
        return f"greatest({', '.join(stddevs)})"

    verdict = f"""CASE
        WHEN net_effect > greatest({SIGNIFICANCE} * standard_error, {MIN_UNITS}) THEN 'new_demand'
        WHEN own_lift > 0 AND {spillover} < -greatest({SIGNIFICANCE} * shifted_error, {MIN_UNITS}) THEN 'shifted_demand'
        ELSE 'unclear' END"""
    return (
        totals.selectExpr("*", f"own_lift + {spillover} AS net_effect")
        .groupBy("scope", "category")
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE repetition = 0) AS {name}")
                for name in (*metrics, "net_effect")
            ),
            expr(f"{standard_error_expr('net_effect')} AS standard_error"),
            expr(f"{standard_error_expr(spillover)} AS shifted_error"),
        )
        .selectExpr("* EXCEPT (shifted_error)", f"{verdict} AS verdict")
        .orderBy("scope", "category")
    )


def _compute_bootstrap_estimates(item_phases: DataFrame) -> DataFrame:
    """Compute effects per category and repetition: 0 is the original data, > 0 is reweighted, < 0 is perturbed."""
    phase_aggs = [
        f"sum(IF(phase = '{p}', {m}, 0)) AS {p}_{m}"
        for p in PHASES
        for m in ("orders", "units", "squares")
    ]
    uniform = "(pmod(xxhash64(item_key, repetition), 1000000) + 0.5) / 1e6"
    unpromoted = "normal_orders + rival_orders"
    all_orders = " + ".join(f"{phase}_orders" for phase in PHASES)

    def perturbed_units_expr(phase: str) -> str:
        sign = f"IF(repetition < 0, sign(xxhash64(item_key, quarter, '{phase}', repetition)), 0)"
        return f"{phase}_units + {sign} * sqrt({phase}_squares) AS {phase}"

    def mh_sum(
        units: str, orders: str, total_orders: str, weight: str = "weight"
    ) -> str:
        """Build a Mantel-Haenszel sum: each item's units weighted by a share of its quarter's orders."""
        return f"coalesce(sum({weight} * ({units}) * try_divide({orders}, {total_orders})), 0)"

    baseline_units = mh_sum("normal_units", "rival_orders", unpromoted, weight="1")
    exposed = mh_sum("rival", "normal_orders", unpromoted)
    unexposed = mh_sum("normal", "rival_orders", unpromoted)
    ratios = {
        "rival": f"IF({baseline_units} >= {MIN_UNITS}, try_divide({exposed}, {unexposed}), NULL)"
    }
    for phase in ("promo", "later"):
        # Days with a rival on promotion also serve as controls, after adjusting for the rival effect.
        rival_term = (
            f"nvl({ratios['rival']}, 1) * {mh_sum(phase, 'rival_orders', all_orders)}"
        )
        numerator = f"{mh_sum(phase, 'normal_orders', all_orders)} + {rival_term}"
        ratios[phase] = (
            f"nvl(try_divide({numerator}, {mh_sum('normal + rival', f'{phase}_orders', all_orders)}), 1)"
        )

    def expected_units_expr(phase: str) -> str:
        """Build the counterfactual units, falling back to normal rates if the phase had no sales (ratio 0)."""
        fallback = mh_sum("normal", f"{phase}_orders", "normal_orders", weight="1")
        return f"IF({ratios[phase]} = 0, {fallback}, sum({phase}) / {ratios[phase]})"

    return (
        item_phases.groupBy("item_key", "category", "quarter")
        .agg(*map(expr, phase_aggs))
        .selectExpr(
            "*", f"explode(sequence({-REPETITIONS}, {REPETITIONS})) AS repetition"
        )
        .selectExpr(
            "*",
            f"IF(repetition > 0, -ln({uniform}), 1) AS weight",
            *map(perturbed_units_expr, PHASES),
        )
        .groupBy("category", "repetition")
        .agg(
            F.sum("promo_units").alias("promo_units"),
            expr(f"sum(IF({unpromoted} = 0, promo_units, 0)) AS inferred_units"),
            expr(f"{expected_units_expr('promo')} AS expected_units"),
            *(
                expr(f"sum({phase}) - {expected_units_expr(phase)} AS {name}")
                for name, phase in _EFFECTS.items()
            ),
        )
    )
