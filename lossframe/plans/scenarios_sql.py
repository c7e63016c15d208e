"""DuckDB reference queries for the portfolio risk jobs on externally simulated claim outcomes."""

from lossframe.plans.inputs_sql import histogram, percentile, is_valid_amount

_DRAWS_CTE = f"""
    draws AS (SELECT DISTINCT portfolio_id, id, trial, greatest(coalesce(amount, 0), 0) AS amount FROM scenario_draws),
    totals AS (SELECT portfolio_id, trial, count(*) AS n_claims, sum(amount)::BIGINT AS total FROM draws GROUP BY ALL),
    candidate AS (
        SELECT DISTINCT id, estimate FROM claim_estimates WHERE model_name = 'candidate' AND {is_valid_amount("estimate")}
    ),
    portfolios AS (
        SELECT portfolio_id, count(*) AS n_members, coalesce(sum(estimate), 0) AS point_estimate,
               count(*) - count(estimate) AS n_unpriced
        FROM (SELECT DISTINCT portfolio_id, id FROM draws) LEFT JOIN candidate USING (id) GROUP BY ALL
    ),
    percentiles AS (
        SELECT portfolio_id, unnest([10, 25, 50, 75, 90, 95, 99]) AS pct,
               unnest([{", ".join(percentile("total", pct) for pct in (10, 25, 50, 75, 90, 95, 99))}]) AS amount
        FROM totals GROUP BY portfolio_id
    ),
    tails AS (
        SELECT portfolio_id, pct AS confidence, amount AS value_at_risk, count(*) AS n_tail, avg(total) AS tail_var
        FROM percentiles JOIN totals USING (portfolio_id) WHERE pct >= 75 AND total >= amount GROUP BY ALL
    )"""

TRIAL_TOTALS = f"WITH {_DRAWS_CTE} SELECT * FROM totals"

VALUE_AT_RISK = f"WITH {_DRAWS_CTE} SELECT * FROM tails"

TAIL_ALLOCATION = f"""
WITH {_DRAWS_CTE},
trials AS (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS n_trials FROM totals)
SELECT portfolio_id, id, confidence, n_tail, sum(amount) / n_trials AS mean_amount,
       sum(if(total >= value_at_risk, amount, 0)) / n_tail AS tail_contribution,
       tail_contribution - mean_amount AS capital, 100 * tail_contribution / nullif(tail_var, 0) AS share_pct
FROM draws JOIN trials USING (portfolio_id, trial) JOIN tails USING (portfolio_id)
GROUP BY portfolio_id, id, confidence, n_tail, n_trials, tail_var"""

LOSS_SUMMARY = f"""
WITH {_DRAWS_CTE}
SELECT portfolio_id, count(*) AS n_trials, avg(total) AS mean_total, median(total::DOUBLE) AS median_total,
       stddev_pop(total) AS std_total, min(total) AS min_total, max(total) AS max_total,
       max_total - min_total AS total_range
FROM totals GROUP BY portfolio_id"""

CAPITAL_BUFFERS = f"""
WITH {_DRAWS_CTE}
SELECT portfolio_id, confidence, point_estimate, n_unpriced, value_at_risk, value_at_risk - point_estimate AS buffer,
       100 * buffer / nullif(point_estimate, 0) AS buffer_pct
FROM tails JOIN portfolios USING (portfolio_id)"""

RESERVE_PLAN = f"""
WITH {_DRAWS_CTE}
SELECT portfolio_id, point_estimate, r.value_at_risk AS reserve, reserve - point_estimate AS risk_margin,
       c.value_at_risk AS regulatory_capital, c.tail_var AS stress_loss, regulatory_capital - reserve AS extra_capital,
       reserve AS reinsurance_trigger, r.tail_var AS loss_if_triggered
FROM portfolios JOIN tails r USING (portfolio_id) JOIN tails c USING (portfolio_id)
WHERE r.confidence = 95 AND c.confidence = 99"""

REINSURANCE_LAYER_COST = f"""
WITH {_DRAWS_CTE}
SELECT portfolio_id, a.amount AS attachment, e.amount AS exhaustion, count(*) FILTER (total > a.amount) AS n_triggered,
       avg(greatest(total - a.amount, 0)) AS expected_excess,
       avg(least(greatest(total - a.amount, 0), e.amount - a.amount)) AS expected_ceded
FROM totals JOIN percentiles a USING (portfolio_id) JOIN percentiles e USING (portfolio_id)
WHERE a.pct = 95 AND e.pct = 99 GROUP BY portfolio_id, a.amount, e.amount"""

SCENARIO_TABLE = f"""
WITH {_DRAWS_CTE},
names(scenario, pct) AS (
    VALUES ('Best Case', 10), ('Optimistic', 25), ('Expected', 50), ('Conservative', 75), ('Stressed', 90),
           ('Severe', 95), ('Catastrophic', 99)
)
SELECT portfolio_id, scenario, pct, amount AS total_loss,
       amount - max(amount) FILTER (pct = 50) OVER (PARTITION BY portfolio_id) AS vs_expected,
       amount / n_members AS per_claim
FROM percentiles JOIN names USING (pct) JOIN portfolios USING (portfolio_id)"""

EXCEEDANCE_CURVE = f"""
WITH {_DRAWS_CTE}
SELECT portfolio_id, trial, total, place, (n - place) / n AS exceedance_probability, 20 * (n - place) <= n AS in_tail
FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY total, trial) AS place,
           count(*) OVER (PARTITION BY portfolio_id) AS n
    FROM totals
)"""

TRIAL_CONVERGENCE = f"""
WITH {_DRAWS_CTE},
running AS (
    SELECT portfolio_id, trial, count(*) OVER so_far AS n_so_far, avg(total) OVER so_far AS running_mean,
           stddev_pop(total) OVER so_far AS deviation, stddev_pop(total) OVER (PARTITION BY portfolio_id) AS s
    FROM totals WINDOW so_far AS (PARTITION BY portfolio_id ORDER BY trial)
)
SELECT portfolio_id, trial, n_so_far, running_mean, running_mean - 1.96 * s / sqrt(n_so_far) AS band_low,
       running_mean + 1.96 * s / sqrt(n_so_far) AS band_high, if(n_so_far % 50 = 1, deviation, NULL) AS running_std
FROM running"""

TOTAL_LOSS_DENSITY = f"""
WITH {_DRAWS_CTE}, losses AS (SELECT portfolio_id, total AS x FROM totals)
SELECT * FROM ({histogram("losses", "portfolio_id", 80)})"""

CLAIM_INTERVALS = f"""
WITH {_DRAWS_CTE},
intervals AS (
    SELECT portfolio_id, id, count(*) AS n_trials, {percentile("amount", 5)} AS ci_low,
           {percentile("amount", 95)} AS ci_high
    FROM draws GROUP BY portfolio_id, id
)
SELECT intervals.*, ci_high - ci_low AS ci_width, estimate, ci_width / nullif(estimate, 0) AS relative_width, loss,
       loss BETWEEN ci_low AND ci_high AS covered
FROM intervals
LEFT JOIN candidate USING (id)
LEFT JOIN (SELECT id, loss FROM claims WHERE {is_valid_amount("loss")}) USING (id)"""

INTERVAL_COVERAGE = f"""
SELECT portfolio_id, count(*) AS n_claims, count(*) FILTER (covered) AS n_covered,
       100 * n_covered / n_claims AS coverage_pct,
       100 * n_covered BETWEEN 85 * n_claims AND 95 * n_claims AS calibrated
FROM ({CLAIM_INTERVALS}) WHERE loss IS NOT NULL GROUP BY portfolio_id"""
