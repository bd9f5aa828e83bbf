"""A per-market Markov chain over the number of weeks since a subscriber's last recharge.

States range from 0 (recharged this week) to 4 (idle for four weeks or more). From any state, a subscriber either
recharges and returns to 0 or advances one state (capped at 4), so five return probabilities describe a market.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.operators.spells import compute_recharge_spells
from airtally.periods import Period, require_sunday
from airtally.scopes import MARKET_COLUMN, SUBSCRIBER_KEYS

LAPSED_STATE = 4
_STATES = range(LAPSED_STATE + 1)


def count_state_transitions(topups: DataFrame, observed: Period) -> DataFrame:
    """Count subscribers and week-to-week transitions per market, as arrays indexed by state.

    `now` counts current subscribers, `moves` outgoing transitions, and `returns` those transitions that go to state 0.
    The weeks between two recharge weeks pass through the states in a fixed order, so counts are derived from the gap
    length without exploding it into one row per week.
    """
    require_sunday(observed.last)
    spells = compute_recharge_spells(
        topups, observed, SUBSCRIBER_KEYS, step_days=7
    ).withColumnRenamed("length", "weeks")
    count_exprs = {
        "now": [
            f"count_if(NOT ended AND least(weeks, {LAPSED_STATE}) = {state})"
            for state in _STATES
        ],
        "moves": [
            *[f"count_if(weeks > {state})" for state in range(LAPSED_STATE)],
            f"sum(greatest(weeks - {LAPSED_STATE}, 0))",
        ],
        "returns": [
            f"count_if(ended AND least(weeks - 1, {LAPSED_STATE}) = {state})"
            for state in _STATES
        ],
    }
    return spells.groupBy(MARKET_COLUMN).agg(
        *[
            expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in count_exprs.items()
        ]
    )


def forecast_states(topups: DataFrame, observed: Period, weeks_ahead: int) -> DataFrame:
    """Forecast the expected `subscribers` per market and state (`idle_weeks`), starting from the last observed week.

    Subscribers in a state with no observed outgoing transitions remain in that state.
    """
    transitions = count_state_transitions(topups, observed)

    def outflow_expr(state: int, count_expr: str) -> str:
        return f"coalesce(element_at(weeks, -1)[{state}] * try_divide({count_expr}, moves[{state}]), 0)"

    inflow_terms = [
        [f"if(moves[{state}] = 0, element_at(weeks, -1)[{state}], 0)"]
        for state in _STATES
    ]
    for state in _STATES:
        inflow_terms[0].append(outflow_expr(state, f"returns[{state}]"))
        inflow_terms[min(state + 1, LAPSED_STATE)].append(
            outflow_expr(state, f"moves[{state}] - returns[{state}]")
        )
    next_week_expr = f"array({', '.join(' + '.join(terms) for terms in inflow_terms)})"
    forecast_expr = (
        f"aggregate(array_repeat(0, {weeks_ahead}), CAST(array(now) AS ARRAY<ARRAY<DOUBLE>>), "
        f"(weeks, step) -> array_append(weeks, {next_week_expr}))"
    )
    return transitions.selectExpr(
        MARKET_COLUMN, f"posexplode({forecast_expr}) AS (weeks_ahead, states)"
    ).selectExpr(
        MARKET_COLUMN, "weeks_ahead", "posexplode(states) AS (idle_weeks, subscribers)"
    )
